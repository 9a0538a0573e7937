-- The first way in which each landed folder's manifest disagrees with the ledger.
WITH manifests AS (
    SELECT file_path, CASE WHEN json_valid(file_text) THEN CASE WHEN json_type(file_text) = 'OBJECT' THEN file_text::JSON END END AS body
    FROM landing_file
    WHERE ends_with(file_path, '/_metadata.json')
),
landed AS (
    SELECT * FROM ingestion_ledger
    WHERE load_status = 'SUCCESS' AND rows_loaded > 0
    QUALIFY row_number() OVER (PARTITION BY landing_path ORDER BY load_timestamp DESC, run_id DESC) = 1
)
SELECT landing_path, run_id, CASE
    WHEN file_path IS NULL THEN 'no_manifest'
    WHEN body IS NULL THEN 'unreadable'
    WHEN run_id IS DISTINCT FROM CASE WHEN json_type(body, '$.run_id') = 'VARCHAR' THEN body ->> '$.run_id' END THEN 'wrong_run'
    WHEN rows_loaded IS DISTINCT FROM
         CASE WHEN json_type(body, '$.rows_loaded') IN ('BIGINT', 'UBIGINT') THEN try_cast(body ->> '$.rows_loaded' AS BIGINT) END THEN 'wrong_count'
    WHEN last_watermark_value IS NULL AND (body ->> '$.new_watermark') IS NULL THEN 'ok'
    WHEN last_watermark_value = try_cast(regexp_extract(body ->> '$.new_watermark',
                               '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$') AS TIMESTAMP) THEN 'ok'
    ELSE 'wrong_watermark' END AS verdict
FROM landed LEFT JOIN manifests ON file_path = landing_path || '/_metadata.json'
