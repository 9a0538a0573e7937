-- Each table's last success, and the failures and missed days around it.
WITH runs AS (SELECT DISTINCT * FROM ingestion_ledger),
marked AS (
    SELECT *, max(load_timestamp) FILTER (load_status = 'SUCCESS')
                  OVER (PARTITION BY source_catalog, source_schema, source_table) AS last_success_at
    FROM runs
)
SELECT source_catalog, source_schema, source_table, last_success_at,
       CASE WHEN last_success_at IS NULL THEN 'never' WHEN last_success_at < TIMESTAMP '2025-03-30' THEN 'stale'
            ELSE 'fresh' END AS freshness,
       last(load_status ORDER BY load_timestamp, run_id, load_status) AS last_status,
       count(*) FILTER (load_status <> 'SUCCESS' AND coalesce(load_timestamp > last_success_at, true)) AS failures_since,
       greatest(DATE '2025-04-01' - min(load_timestamp)::DATE, 0) - count(DISTINCT load_timestamp::DATE)
           FILTER (load_status = 'SUCCESS' AND load_timestamp < TIMESTAMP '2025-04-01') AS missed_days
FROM marked
GROUP BY source_catalog, source_schema, source_table, last_success_at
