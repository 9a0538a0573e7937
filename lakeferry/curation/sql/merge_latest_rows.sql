-- Each customer's newest committed row.
WITH committed AS (
    SELECT DISTINCT * FROM landed_customer
    WHERE _ingest_run_id IN (SELECT run_id FROM ingestion_ledger WHERE load_status = 'SUCCESS')
)
SELECT *, count(*) OVER (PARTITION BY customer_id) AS times_landed
FROM committed
QUALIFY row_number() OVER (PARTITION BY customer_id
                           ORDER BY modified_date DESC NULLS LAST, _ingest_load_ts DESC, _ingest_run_id DESC) = 1
