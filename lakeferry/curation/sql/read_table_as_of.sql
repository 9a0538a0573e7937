-- Each customer's last landed row on 21 March, from its source's snapshot onwards.
WITH committed AS (
    SELECT * FROM landed_customer
    WHERE _ingest_run_id IN (SELECT run_id FROM ingestion_ledger WHERE load_status = 'SUCCESS')
),
known AS (
    SELECT *, max(_ingest_load_ts) FILTER (_ingest_load_type = 'full') OVER (PARTITION BY _ingest_source_table) AS snapshot_at
    FROM committed
    WHERE _ingest_load_ts <= TIMESTAMP '2025-03-21'
)
SELECT customer_id, customer_name, account_type, tier_code, credit_limit, is_active, modified_date,
       _ingest_run_id, _ingest_load_ts, _ingest_load_type, _ingest_source_table
FROM known
WHERE snapshot_at IS NULL OR _ingest_load_ts >= snapshot_at
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_load_ts DESC, _ingest_run_id DESC) = 1
