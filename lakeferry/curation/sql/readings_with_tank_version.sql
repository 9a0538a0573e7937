-- Each reading with the tank version that started last before it, unless that had ended.
WITH periods AS (
    SELECT *, least(row_end, lead(row_start) OVER (PARTITION BY tank_id ORDER BY row_start)) AS ended_at FROM tank
)
SELECT reading.tank_id, sensor_id, reading_timestamp, level_pct, periods.row_start AS version_start, customer_id, capacity_gal
FROM tank_reading AS reading
LEFT JOIN periods
  ON periods.tank_id = reading.tank_id AND periods.row_start <= reading_timestamp
 AND reading_timestamp < coalesce(ended_at, TIMESTAMP 'infinity')
