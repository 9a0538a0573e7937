-- The distinct committed increment rows, summed up by date and source.
WITH committed AS (
    SELECT DISTINCT * FROM landed_customer
    WHERE _ingest_run_id IN (SELECT run_id FROM ingestion_ledger WHERE load_status = 'SUCCESS')
)
SELECT _ingest_load_ts::DATE AS ingestion_date, _ingest_source_table, count(*) AS row_count,
       count(DISTINCT _ingest_run_id) AS run_count, count(DISTINCT customer_id) AS customer_count,
       max(modified_date) AS max_modified_date
FROM committed
WHERE _ingest_load_type = 'incr'
GROUP BY ALL
