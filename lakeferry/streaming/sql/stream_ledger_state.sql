-- Each table's totals and its last row.
WITH runs AS (SELECT DISTINCT * FROM ingestion_ledger)
SELECT source_catalog, source_schema, source_table,
       max(last_watermark_value) FILTER (load_status = 'SUCCESS') AS watermark,
       coalesce(sum(rows_loaded) FILTER (load_status = 'SUCCESS'), 0)::BIGINT AS total_rows,
       count(*) FILTER (load_status <> 'SUCCESS') AS failures,
       last(run_id ORDER BY load_timestamp, run_id, load_status) AS last_run_id, max(load_timestamp) AS last_run_at,
       last(load_status ORDER BY load_timestamp, run_id, load_status) AS last_status
FROM runs
GROUP BY ALL
