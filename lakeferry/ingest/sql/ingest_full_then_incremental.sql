-- The last snapshot, from r1 or r3, and the increments of r2 and r4.
WITH runs(run_id, started_at) AS (
    VALUES ('r1', TIMESTAMP '2025-03-01'),
           ('r2', TIMESTAMP '2025-03-11'),
           ('r3', TIMESTAMP '2025-03-21'),
           ('r4', TIMESTAMP '2025-04-01')
),
seen AS (
    SELECT * EXCLUDE (row_end)
    FROM runs JOIN customer_address ON row_start <= started_at AND (row_end IS NULL OR row_end > started_at)
),
-- The greatest stamp landed before a run is the greatest that any earlier run saw.
watermarks AS (
    SELECT runs.run_id, max(seen.modified_date) AS watermark
    FROM runs LEFT JOIN seen ON seen.run_id < runs.run_id
    GROUP BY runs.run_id
)
SELECT seen.* EXCLUDE (run_id, started_at), run_id AS _ingest_run_id, started_at AS _ingest_load_ts,
       CASE WHEN run_id IN ('r1', 'r3') THEN 'full' ELSE 'incr' END AS _ingest_load_type,
       'erp.dbo.customer_address' AS _ingest_source_table
FROM seen JOIN watermarks USING (run_id)
WHERE run_id = (SELECT max(run_id) FROM seen WHERE run_id IN ('r1', 'r3'))
   OR run_id IN ('r2', 'r4') AND (watermark IS NULL OR modified_date > watermark)
