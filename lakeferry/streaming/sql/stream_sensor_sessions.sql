-- A reading opens a session if it comes more than 36 hours after the sensor's previous one.
WITH marked AS (
    SELECT *, reading_timestamp > lag(reading_timestamp) OVER in_order + INTERVAL 36 HOURS AS opens
    FROM tank_reading
    WHERE reading_timestamp IS NOT NULL
    WINDOW in_order AS (PARTITION BY tank_id, sensor_id ORDER BY reading_timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY tank_id, sensor_id ORDER BY reading_timestamp) AS session_no
    FROM marked
)
SELECT tank_id, sensor_id, min(reading_timestamp) AS session_start, max(reading_timestamp) AS session_end,
       count(*) AS reading_count
FROM numbered
GROUP BY tank_id, sensor_id, session_no
