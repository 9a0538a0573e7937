-- The tables with a future watermark, and where they stand without it.
WITH commits AS (
    SELECT DISTINCT *, coalesce(last_watermark_value > load_timestamp + INTERVAL 24 HOURS, false) AS is_bad
    FROM ingestion_ledger
    WHERE load_status = 'SUCCESS'
)
SELECT source_catalog, source_schema, source_table, count(*) FILTER (is_bad) AS bad_runs,
       min(load_timestamp) FILTER (is_bad) AS stalled_since, max(last_watermark_value) AS old_watermark,
       max(last_watermark_value) FILTER (NOT is_bad) AS new_watermark
FROM commits
GROUP BY ALL
HAVING bad_runs > 0
