-- Successful runs whose watermark is in the future, fell, or changed its column.
WITH runs AS (SELECT DISTINCT * FROM ingestion_ledger),
compared AS (
    SELECT *, max(last_watermark_value) OVER earlier AS earlier_watermark,
           last_value(watermark_column IGNORE NULLS) OVER earlier AS earlier_column
    FROM runs
    WHERE load_status = 'SUCCESS'
    WINDOW earlier AS (PARTITION BY source_catalog, source_schema, source_table ORDER BY load_timestamp, run_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
findings AS (
    SELECT *, 'future' AS finding FROM compared WHERE last_watermark_value > load_timestamp + INTERVAL 24 HOURS
    UNION ALL SELECT *, 'regressed' FROM compared WHERE last_watermark_value < earlier_watermark
    UNION ALL SELECT *, 'column_changed' FROM compared WHERE watermark_column <> earlier_column
)
SELECT run_id, finding, source_catalog, source_schema, source_table, load_timestamp, last_watermark_value, earlier_watermark
FROM findings
