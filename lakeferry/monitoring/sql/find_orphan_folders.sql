-- The increment folders that no SUCCESS row names.
WITH files AS (SELECT *, regexp_replace(file_path, '/[^/]*$', '') AS folder FROM landing_file)
SELECT folder, CASE WHEN folder IN (SELECT landing_path FROM ingestion_ledger) THEN 'failed' ELSE 'unrecorded' END AS cause,
       count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
       bool_or(file_path = folder || '/_metadata.json') AS has_manifest, max(modified_at) AS newest_file_at,
       newest_file_at < TIMESTAMP '2025-03-25' AS can_delete
FROM files
WHERE contains(folder, '/load_type=incr/')
  AND folder NOT IN (SELECT landing_path FROM ingestion_ledger WHERE load_status = 'SUCCESS')
GROUP BY folder
