-- Incremental runs far from the median of the seven before them.
WITH runs AS (SELECT DISTINCT * FROM ingestion_ledger),
assessed AS (
    SELECT *, list_sort(list(rows_loaded) OVER recent)[4] AS usual_rows
    FROM runs
    WHERE load_status = 'SUCCESS' AND load_type = 'incr'
    WINDOW recent AS (PARTITION BY source_catalog, source_schema, source_table ORDER BY load_timestamp, run_id
                      ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent = 7
)
SELECT run_id, source_catalog, source_schema, source_table, load_timestamp, rows_loaded, usual_rows,
       CASE WHEN rows_loaded > 8 * usual_rows THEN 'spike' WHEN 8 * rows_loaded < usual_rows THEN 'drop' END AS anomaly
FROM assessed
WHERE usual_rows >= 20 AND anomaly IS NOT NULL
