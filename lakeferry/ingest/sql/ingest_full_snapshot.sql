-- The rows that the last non-empty full load saw.
WITH runs(run_id, started_at) AS (
    VALUES ('r1', TIMESTAMP '2025-03-01'),
           ('r2', TIMESTAMP '2025-03-21')
),
seen AS (
    SELECT * EXCLUDE (row_end)
    FROM runs JOIN delivery_line_item ON row_start <= started_at AND (row_end IS NULL OR row_end > started_at)
)
SELECT * EXCLUDE (run_id, started_at), run_id AS _ingest_run_id, started_at AS _ingest_load_ts,
       'full' AS _ingest_load_type, 'erp.dbo.delivery_line_item' AS _ingest_source_table
FROM seen
WHERE run_id = (SELECT max(run_id) FROM seen)
