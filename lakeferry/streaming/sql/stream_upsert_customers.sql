-- Each customer's newest committed row.
WITH committed AS (
    SELECT * FROM landed_customer
    WHERE _ingest_run_id IN (SELECT run_id FROM ingestion_ledger WHERE load_status = 'SUCCESS')
)
SELECT customer_id, customer_name, account_type, tier_code, credit_limit, is_active, modified_date,
       _ingest_run_id, _ingest_load_ts
FROM committed
QUALIFY row_number() OVER (PARTITION BY customer_id
                           ORDER BY modified_date DESC NULLS LAST, _ingest_load_ts DESC, _ingest_run_id DESC) = 1
