-- The distinct landed rows of committed runs, with their run's count and watermark.
SELECT DISTINCT customer_id, customer_name, account_type, tier_code, credit_limit, is_active, modified_date,
       _ingest_run_id, rows_loaded AS batch_rows, last_watermark_value AS batch_watermark
FROM landed_customer JOIN ingestion_ledger ON run_id = _ingest_run_id AND load_status = 'SUCCESS'
