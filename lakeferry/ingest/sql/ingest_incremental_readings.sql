-- The readings that four incremental runs land.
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
),
landed AS (
    SELECT seen.* FROM seen JOIN watermarks USING (run_id) WHERE watermark IS NULL OR reading_timestamp > watermark
)
SELECT * EXCLUDE (run_id, started_at), run_id AS _ingest_run_id, started_at AS _ingest_load_ts,
       'incr' AS _ingest_load_type, 'erp.dbo.tank_reading' AS _ingest_source_table, started_at::DATE AS ingestion_date
FROM landed
