-- Every manifest's twelve fields; an ill-formed value is null.
WITH manifests AS (
    SELECT file_path, CASE WHEN json_valid(file_text) THEN CASE WHEN json_type(file_text) = 'OBJECT' THEN file_text::JSON END END AS body
    FROM landing_file
    WHERE ends_with(file_path, '/_metadata.json')
)
SELECT file_path, body IS NOT NULL AS is_readable,
       CASE WHEN json_type(body, '$.source_catalog') = 'VARCHAR' THEN body ->> '$.source_catalog' END AS source_catalog,
       CASE WHEN json_type(body, '$.source_schema') = 'VARCHAR' THEN body ->> '$.source_schema' END AS source_schema,
       CASE WHEN json_type(body, '$.source_table') = 'VARCHAR' THEN body ->> '$.source_table' END AS source_table,
       CASE WHEN json_type(body, '$.pk_columns') = 'VARCHAR' THEN body ->> '$.pk_columns' END AS pk_columns,
       CASE WHEN json_type(body, '$.watermark_column') = 'VARCHAR' THEN body ->> '$.watermark_column' END AS watermark_column,
       CASE WHEN json_type(body, '$.load_type') = 'VARCHAR' THEN body ->> '$.load_type' END AS load_type,
       CASE WHEN json_type(body, '$.rows_loaded') IN ('BIGINT', 'UBIGINT') THEN try_cast(body ->> '$.rows_loaded' AS BIGINT) END AS rows_loaded,
       try_cast(regexp_extract(body ->> '$.last_watermark',
                               '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$') AS TIMESTAMP) AS last_watermark,
       try_cast(regexp_extract(body ->> '$.new_watermark',
                               '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$') AS TIMESTAMP) AS new_watermark,
       CASE WHEN json_type(body, '$.run_id') = 'VARCHAR' THEN body ->> '$.run_id' END AS run_id,
       try_cast(regexp_extract(body ->> '$.load_timestamp',
                               '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$') AS TIMESTAMP) AS load_timestamp,
       CASE WHEN json_type(body, '$.landing_path') = 'VARCHAR' THEN body ->> '$.landing_path' END AS landing_path
FROM manifests
