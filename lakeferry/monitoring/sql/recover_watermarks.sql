-- Each table's watermark by its manifests and by the ledger.
WITH manifests AS (
    SELECT file_path, CASE WHEN json_valid(file_text) THEN CASE WHEN json_type(file_text) = 'OBJECT' THEN file_text::JSON END END AS body
    FROM landing_file
    WHERE ends_with(file_path, '/_metadata.json')
),
stated AS (
    SELECT CASE WHEN json_type(body, '$.source_catalog') = 'VARCHAR' THEN body ->> '$.source_catalog' END AS source_catalog,
           CASE WHEN json_type(body, '$.source_schema') = 'VARCHAR' THEN body ->> '$.source_schema' END AS source_schema,
           CASE WHEN json_type(body, '$.source_table') = 'VARCHAR' THEN body ->> '$.source_table' END AS source_table,
           try_cast(regexp_extract(body ->> '$.new_watermark',
                               '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$') AS TIMESTAMP) AS new_watermark
    FROM manifests
),
recovered AS (
    SELECT source_catalog, source_schema, source_table, count(*) AS manifests, max(new_watermark) AS recovered_watermark
    FROM stated
    WHERE source_catalog || source_schema || source_table IS NOT NULL
    GROUP BY ALL
),
recorded AS (
    SELECT source_catalog, source_schema, source_table,
           max(last_watermark_value) FILTER (load_status = 'SUCCESS') AS ledger_watermark
    FROM ingestion_ledger
    GROUP BY ALL
)
SELECT source_catalog, source_schema, source_table, coalesce(manifests, 0) AS manifests, recovered_watermark,
       ledger_watermark, recovered_watermark IS NOT DISTINCT FROM ledger_watermark AS agrees
FROM recovered FULL JOIN recorded USING (source_catalog, source_schema, source_table)
