-- Every customer, stamped by the first run.
SELECT *, 'r1' AS _ingest_run_id, TIMESTAMP '2025-04-01' AS _ingest_load_ts, 'incr' AS _ingest_load_type,
       'erp.dbo.fuel_customer' AS _ingest_source_table, DATE '2025-04-01' AS ingestion_date
FROM fuel_customer
