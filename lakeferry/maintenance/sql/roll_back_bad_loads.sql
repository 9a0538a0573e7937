-- What undoing the customer loads since 10 March, and loading again, comes to in each district.
WITH runs AS (
    SELECT DISTINCT *, load_timestamp >= TIMESTAMP '2025-03-10' AS revoked FROM ingestion_ledger
    WHERE load_status = 'SUCCESS' AND source_catalog = 'erp' AND source_table = 'fuel_customer'
),
batches AS (SELECT _ingest_run_id AS run_id, count(*) AS size FROM landed_customer GROUP BY ALL),
undone AS (
    SELECT source_schema AS district, count(*) FILTER (revoked) AS revoked_runs,
           coalesce(sum(size) FILTER (revoked), 0)::BIGINT AS withdrawn_rows,
           max(last_watermark_value) FILTER (NOT revoked) AS restored_watermark,
           CASE WHEN bool_or(revoked AND load_type = 'full' AND rows_loaded > 0) THEN 'full' ELSE 'incr' END AS reload_type
    FROM runs LEFT JOIN batches USING (run_id) GROUP BY source_schema HAVING revoked_runs > 0
)
SELECT undone.*, count(customer_id) AS rows_loaded, greatest(max(modified_date), max(restored_watermark)) AS new_watermark
FROM undone LEFT JOIN fuel_customer c ON c.district = undone.district
 AND (reload_type = 'full' OR restored_watermark IS NULL OR modified_date > restored_watermark)
GROUP BY ALL
