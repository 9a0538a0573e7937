-- The watched values that differ from the customer's previous committed run.
WITH committed AS (
    SELECT DISTINCT * FROM landed_customer
    WHERE _ingest_run_id IN (SELECT run_id FROM ingestion_ledger WHERE load_status = 'SUCCESS')
),
cells AS (
    SELECT customer_id, _ingest_run_id AS run_id, _ingest_load_ts AS load_ts,
           unnest(['customer_name', 'account_type', 'tier_code', 'credit_limit', 'is_active', 'email']) AS column_name,
           unnest([customer_name, account_type, tier_code, credit_limit::VARCHAR, is_active::VARCHAR, contact.email]) AS new_value
    FROM committed
)
SELECT customer_id, run_id, column_name, load_ts, lag(new_value) OVER in_order AS old_value, new_value
FROM cells
WINDOW in_order AS (PARTITION BY customer_id, column_name ORDER BY load_ts, run_id)
QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value
