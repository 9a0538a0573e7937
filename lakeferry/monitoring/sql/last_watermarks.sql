-- Each table's greatest committed watermark.
SELECT source_catalog, source_schema, source_table,
       max(last_watermark_value) FILTER (load_status = 'SUCCESS') AS watermark,
       count(DISTINCT run_id) FILTER (load_status = 'SUCCESS') AS successful_runs
FROM ingestion_ledger
GROUP BY ALL
