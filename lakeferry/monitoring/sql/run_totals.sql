-- Runs and rows at three levels.
WITH runs AS (SELECT DISTINCT *, load_timestamp::DATE AS run_date, load_status = 'SUCCESS' AS is_success FROM ingestion_ledger)
SELECT CASE grouping(run_date, source_table) WHEN 0 THEN 'table_day' WHEN 1 THEN 'day' ELSE 'all' END AS total_level,
       run_date, source_table, count(*) FILTER (is_success) AS succeeded, count(*) FILTER (NOT is_success) AS failed,
       count(*) FILTER (is_success AND rows_loaded = 0) AS empty_runs,
       coalesce(sum(rows_loaded) FILTER (is_success), 0)::BIGINT AS rows_loaded
FROM runs
GROUP BY ROLLUP (run_date, source_table)
