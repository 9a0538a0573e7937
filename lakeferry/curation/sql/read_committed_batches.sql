-- The landed rows of runs with a SUCCESS row.
WITH committed AS (
    SELECT * FROM landed_customer
    WHERE _ingest_run_id IN (SELECT run_id FROM ingestion_ledger WHERE load_status = 'SUCCESS')
)
SELECT *, CASE WHEN _ingest_load_type = 'incr' THEN _ingest_load_ts::DATE END AS ingestion_date FROM committed
