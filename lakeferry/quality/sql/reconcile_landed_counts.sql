-- Each customer increment's landed rows beside its recorded count.
WITH recorded AS (
    SELECT DISTINCT run_id, rows_loaded AS recorded_rows
    FROM ingestion_ledger
    WHERE load_status = 'SUCCESS' AND source_catalog = 'erp' AND source_table = 'fuel_customer' AND load_type = 'incr'
),
landed AS (SELECT _ingest_run_id AS run_id, customer_id FROM landed_customer WHERE _ingest_load_type = 'incr')
SELECT run_id, recorded_rows, count(customer_id) AS landed_rows, count(DISTINCT customer_id) AS landed_keys,
       CASE WHEN recorded_rows IS NULL THEN 'orphan' WHEN landed_rows < recorded_rows THEN 'short'
            WHEN landed_rows > recorded_rows THEN 'excess' ELSE 'ok' END AS verdict
FROM recorded FULL JOIN landed USING (run_id)
GROUP BY run_id, recorded_rows
