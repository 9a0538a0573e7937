-- What erasing the requested customers makes of each batch, its ledger row and its manifests.
WITH batches AS (
    SELECT _ingest_run_id AS run_id, count(*) AS rows_before,
           count(*) FILTER (customer_id IN (SELECT customer_id FROM erasure_request)) AS rows_erased
    FROM landed_customer GROUP BY ALL
),
commits AS (SELECT DISTINCT run_id, rows_loaded, last_watermark_value FROM ingestion_ledger WHERE load_status = 'SUCCESS'),
bodies AS (
    SELECT CASE WHEN json_valid(file_text) THEN CASE WHEN json_type(file_text) = 'OBJECT' THEN file_text::JSON END END AS body
    FROM landing_file WHERE ends_with(file_path, '/_metadata.json')
),
manifests AS (
    SELECT body ->> '$.run_id' AS run_id, true AS has_manifest,
           max(CASE WHEN json_type(body, '$.rows_loaded') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(body ->> '$.rows_loaded' AS BIGINT) END) AS stated
    FROM bodies WHERE json_type(body, '$.run_id') = 'VARCHAR' GROUP BY ALL
)
SELECT run_id, CASE rows_erased WHEN 0 THEN 'untouched' WHEN rows_before THEN 'removed' ELSE 'rewritten' END AS action,
       rows_erased, rows_before - rows_erased AS rows_left,
       CASE WHEN rows_erased > 0 AND rows_loaded IS NOT NULL THEN rows_left ELSE rows_loaded END AS ledger_rows_loaded,
       last_watermark_value,
       CASE WHEN rows_erased = 0 THEN stated WHEN rows_left > 0 AND has_manifest THEN rows_left END AS manifest_rows_loaded
FROM batches LEFT JOIN commits USING (run_id) LEFT JOIN manifests USING (run_id)
