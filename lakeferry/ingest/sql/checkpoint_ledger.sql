-- The last checkpoint holds all but the last period.
WITH placed AS (
    SELECT *, load_timestamp < TIMESTAMP '2025-03-31' AS is_folded FROM ingestion_ledger
)
SELECT source_catalog, source_schema, source_table,
       count(*) FILTER (is_folded) AS checkpoint_rows, count(*) FILTER (NOT is_folded) AS tail_rows,
       max(last_watermark_value) FILTER (is_folded AND load_status = 'SUCCESS') AS checkpoint_watermark,
       max(last_watermark_value) FILTER (load_status = 'SUCCESS') AS watermark
FROM placed
GROUP BY ALL
