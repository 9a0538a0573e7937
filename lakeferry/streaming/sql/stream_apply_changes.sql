-- Each tank's last version, unless that has ended.
SELECT * EXCLUDE (row_end)
FROM tank
QUALIFY row_number() OVER (PARTITION BY tank_id ORDER BY row_start DESC) = 1 AND row_end IS NULL
