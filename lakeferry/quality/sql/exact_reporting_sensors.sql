-- The true numbers that the daily sketches estimate.
WITH arrivals AS (SELECT row_start::DATE AS day, json_array(tank_id, sensor_id) AS sensor FROM tank_reading),
days AS (SELECT day AS arrival_date, count(*) AS row_count, count(DISTINCT sensor) AS day_sensors FROM arrivals GROUP BY day)
SELECT *, (SELECT count(DISTINCT sensor) FROM arrivals WHERE day BETWEEN arrival_date - 6 AND arrival_date) AS week_sensors
FROM days
