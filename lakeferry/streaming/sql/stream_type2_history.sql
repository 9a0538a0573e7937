-- One row per customer and period of unchanged tier and limit.
WITH committed AS (
    SELECT DISTINCT * FROM landed_customer
    WHERE _ingest_run_id IN (SELECT run_id FROM ingestion_ledger WHERE load_status = 'SUCCESS')
),
openings AS (
    SELECT * FROM committed
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY _ingest_load_ts, _ingest_run_id)
    QUALIFY row_number() OVER in_order = 1
         OR tier_code IS DISTINCT FROM lag(tier_code) OVER in_order
         OR credit_limit IS DISTINCT FROM lag(credit_limit) OVER in_order
)
SELECT customer_id, _ingest_run_id AS run_id, tier_code, credit_limit, _ingest_load_ts AS valid_from,
       lead(_ingest_load_ts) OVER in_order AS valid_to
FROM openings
WINDOW in_order AS (PARTITION BY customer_id ORDER BY _ingest_load_ts, _ingest_run_id)
