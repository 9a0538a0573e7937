-- Each key's last copy, with the number of copies.
SELECT tank_id, sensor_id, reading_timestamp, level_pct, row_start,
       count(*) OVER same_key AS copies, min(row_start) OVER same_key AS first_seen
FROM tank_reading
WINDOW same_key AS (PARTITION BY tank_id, sensor_id, reading_timestamp)
QUALIFY row_number() OVER (PARTITION BY tank_id, sensor_id, reading_timestamp
                           ORDER BY row_start DESC, level_pct DESC NULLS LAST) = 1
