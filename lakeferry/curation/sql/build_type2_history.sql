-- One row per customer and period of unchanged attributes.
WITH committed AS (
    SELECT DISTINCT * FROM landed_customer
    WHERE _ingest_run_id IN (SELECT run_id FROM ingestion_ledger WHERE load_status = 'SUCCESS')
),
openings AS (
    SELECT * FROM committed
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY modified_date NULLS FIRST, _ingest_load_ts, _ingest_run_id)
    QUALIFY row_number() OVER in_order = 1
         OR customer_name IS DISTINCT FROM lag(customer_name) OVER in_order
         OR account_type IS DISTINCT FROM lag(account_type) OVER in_order
         OR tier_code IS DISTINCT FROM lag(tier_code) OVER in_order
         OR credit_limit IS DISTINCT FROM lag(credit_limit) OVER in_order
         OR is_active IS DISTINCT FROM lag(is_active) OVER in_order
)
SELECT customer_id, (row_number() OVER in_order)::INTEGER AS version_no,
       customer_name, account_type, tier_code, credit_limit, is_active,
       modified_date AS valid_from, lead(modified_date) OVER in_order AS valid_to,
       lead(customer_id) OVER in_order IS NULL AS is_current
FROM openings
WINDOW in_order AS (PARTITION BY customer_id ORDER BY modified_date NULLS FIRST, _ingest_load_ts, _ingest_run_id)
