-- Each address as the last run that took it saw it.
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
),
landed AS (
    SELECT seen.* FROM seen JOIN watermarks USING (run_id) WHERE watermark IS NULL OR modified_date > watermark
)
SELECT * EXCLUDE (run_id, started_at), min(run_id) OVER (PARTITION BY customer_id, address_id) AS first_run_id,
       run_id AS last_run_id
FROM landed
QUALIFY row_number() OVER (PARTITION BY customer_id, address_id ORDER BY run_id DESC, row_start DESC) = 1
