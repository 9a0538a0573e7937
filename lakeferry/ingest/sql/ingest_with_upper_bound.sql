-- What four nightly runs land and hold back when they stop at their own start.
WITH runs(run_id, started_at) AS (
    VALUES ('r1', TIMESTAMP '2025-03-29'),
           ('r2', TIMESTAMP '2025-03-30'),
           ('r3', TIMESTAMP '2025-03-31'),
           ('r4', TIMESTAMP '2025-04-01')
),
seen AS (
    SELECT run_id, reading_timestamp, coalesce(reading_timestamp > started_at, false) AS is_held
    FROM runs JOIN tank_reading ON row_start <= started_at
),
watermarks AS (
    SELECT runs.run_id, max(reading_timestamp) AS watermark
    FROM runs LEFT JOIN seen ON seen.run_id < runs.run_id AND NOT is_held
    GROUP BY runs.run_id
)
SELECT run_id,
       count(*) FILTER (NOT is_held AND (watermark IS NULL OR reading_timestamp > watermark)) AS rows_loaded,
       count(*) FILTER (is_held) AS held_back,
       greatest(watermark, max(reading_timestamp) FILTER (NOT is_held)) AS last_watermark_value
FROM watermarks LEFT JOIN seen USING (run_id)
GROUP BY run_id, watermark
