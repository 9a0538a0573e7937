-- The files that a compaction plan must put into groups.
SELECT file_path, split_part(file_path, '/load_type=incr/', 1) AS table_folder, size_bytes
FROM landing_file
WHERE contains(file_path, '/load_type=incr/') AND ends_with(file_path, '.parquet')
  AND size_bytes > 0 AND size_bytes < 32 * 1024 * 1024
  AND regexp_replace(file_path, '/[^/]*$', '') IN (SELECT landing_path FROM ingestion_ledger WHERE load_status = 'SUCCESS')
