-- Tries every reading against every nightly run, for every overlap.
WITH runs AS (
    SELECT started_at, CASE WHEN started_at > TIMESTAMP '2025-02-19' THEN started_at - INTERVAL 1 DAY END AS previous_start,
           (SELECT max(reading_timestamp) FROM tank_reading WHERE row_start <= previous_start) AS watermark
    FROM generate_series(TIMESTAMP '2025-02-19', TIMESTAMP '2025-04-01', INTERVAL 1 DAY) AS nights(started_at)
),
windows(lookback_hours) AS (VALUES (0), (1), (6), (24), (72)),
readings AS (SELECT *, row_number() OVER () AS reading_id FROM tank_reading WHERE row_start <= TIMESTAMP '2025-04-01'),
loads AS (
    SELECT lookback_hours, reading_id
    FROM windows, runs, readings
    WHERE row_start <= started_at AND (watermark IS NULL OR reading_timestamp > watermark - to_hours(lookback_hours))
)
SELECT lookback_hours, count(DISTINCT reading_id) AS captured_rows,
       (SELECT count(*) FROM readings) - captured_rows AS lost_rows, count(reading_id) AS total_loaded
FROM windows LEFT JOIN loads USING (lookback_hours)
GROUP BY lookback_hours
