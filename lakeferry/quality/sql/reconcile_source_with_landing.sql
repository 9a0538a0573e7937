-- The customers whose source row and last landed row differ.
WITH committed AS (
    SELECT * FROM landed_customer
    WHERE _ingest_run_id IN (SELECT run_id FROM ingestion_ledger WHERE load_status = 'SUCCESS')
),
landed AS (
    SELECT * FROM committed
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_load_ts DESC, _ingest_run_id DESC) = 1
),
watermarks AS (
    SELECT source_schema, max(last_watermark_value) AS watermark
    FROM ingestion_ledger
    WHERE load_status = 'SUCCESS' AND source_catalog = 'erp' AND source_table = 'fuel_customer'
    GROUP BY ALL
)
SELECT customer_id,
       CASE WHEN landed.row_version IS NULL THEN 'missing' WHEN source.row_version IS NULL THEN 'deleted' ELSE 'stale' END AS finding,
       source.modified_date AS source_modified, landed.modified_date AS landed_modified,
       coalesce(source.row_version IS NOT NULL AND (watermark IS NULL OR watermark < source.modified_date), false) AS next_run_mends
FROM fuel_customer AS source FULL JOIN landed USING (customer_id)
LEFT JOIN watermarks ON source_schema = source.district
WHERE source.row_version IS DISTINCT FROM landed.row_version
