-- A stretch of failures and the success that ends it have the same number of successes before them.
WITH runs AS (SELECT DISTINCT * FROM ingestion_ledger),
counted AS (
    SELECT *, count(*) FILTER (load_status = 'SUCCESS') OVER (
                  PARTITION BY source_catalog, source_schema, source_table ORDER BY load_timestamp, run_id, load_status
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS successes_before
    FROM runs
),
stretches AS (
    SELECT source_catalog, source_schema, source_table, successes_before,
           count(*) FILTER (load_status <> 'SUCCESS') AS failures,
           min(load_timestamp) FILTER (load_status <> 'SUCCESS') AS started_at,
           max(load_timestamp) FILTER (load_status <> 'SUCCESS') AS last_failed_at,
           max(load_timestamp) FILTER (load_status = 'SUCCESS') AS recovered_at
    FROM counted
    GROUP BY ALL
)
SELECT source_catalog, source_schema, source_table,
       (row_number() OVER (PARTITION BY source_catalog, source_schema, source_table ORDER BY successes_before))::INTEGER AS outage_no,
       failures, started_at, last_failed_at, recovered_at,
       (epoch_us(recovered_at) - epoch_us(started_at)) // 1000000 AS outage_seconds
FROM stretches
WHERE failures > 0
