-- Each key as the first run that considered it saw it.
WITH runs(run_id, started_at) AS (
    VALUES ('r1', TIMESTAMP '2025-03-01'),
           ('r2', TIMESTAMP '2025-03-11'),
           ('r3', TIMESTAMP '2025-03-21'),
           ('r4', TIMESTAMP '2025-04-01')
),
seen AS (
    SELECT * FROM runs JOIN tank_reading ON row_start <= started_at
),
-- The greatest stamp landed before a run is the greatest that any earlier run saw.
watermarks AS (
    SELECT runs.run_id, max(seen.reading_timestamp) AS watermark
    FROM runs LEFT JOIN seen ON seen.run_id < runs.run_id
    GROUP BY runs.run_id
)
SELECT tank_id, sensor_id, reading_timestamp, level_pct, row_start, run_id AS _ingest_run_id
FROM seen JOIN watermarks USING (run_id)
WHERE watermark IS NULL OR reading_timestamp > watermark - INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY tank_id, sensor_id, reading_timestamp
                           ORDER BY run_id, row_start DESC, level_pct DESC NULLS LAST) = 1
