-- Whether each committed increment is recent, covered by a later snapshot, or still needed.
WITH runs AS (SELECT DISTINCT * FROM ingestion_ledger WHERE load_status = 'SUCCESS'),
files AS (
    SELECT *, regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
           CASE WHEN json_valid(file_text) THEN CASE WHEN json_type(file_text) = 'OBJECT' THEN file_text::JSON END END AS body
    FROM landing_file
),
snapshots AS (
    SELECT * FROM runs
    WHERE load_type = 'full'
      AND EXISTS (SELECT 1 FROM files WHERE folder = landing_path AND ends_with(file_path, '.parquet') AND size_bytes > 0)
      AND EXISTS (SELECT 1 FROM files WHERE file_path = landing_path || '/_metadata.json'
                  AND json_type(body, '$.run_id') = 'VARCHAR' AND (body ->> '$.run_id') = run_id)
),
folders AS (SELECT folder, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes FROM files GROUP BY folder)
SELECT run_id, source_catalog, source_schema, source_table, load_timestamp,
       CASE WHEN load_timestamp >= TIMESTAMP '2025-03-25' THEN 'recent'
            WHEN EXISTS (SELECT 1 FROM snapshots s
                         WHERE s.source_catalog = r.source_catalog AND s.source_schema = r.source_schema
                           AND s.source_table = r.source_table AND s.load_timestamp > r.load_timestamp
                           AND s.last_watermark_value >= r.last_watermark_value) THEN 'expired'
            ELSE 'needed' END AS verdict,
       coalesce(file_count, 0) AS file_count, coalesce(total_bytes, 0) AS total_bytes
FROM runs r LEFT JOIN folders ON folder = landing_path
WHERE load_type = 'incr'
