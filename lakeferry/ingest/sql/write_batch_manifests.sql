-- The manifests of three incremental runs and of a full one, r4.
WITH runs(run_id, started_at) AS (
    VALUES ('r1', TIMESTAMP '2025-03-01'),
           ('r2', TIMESTAMP '2025-03-11 12:00:00'),
           ('r3', TIMESTAMP '2025-03-11 12:00:00'),
           ('r4', TIMESTAMP '2025-03-21 12:00:00')
),
seen AS (
    SELECT * EXCLUDE (row_end)
    FROM runs JOIN tank ON row_start <= started_at AND (row_end IS NULL OR row_end > started_at)
),
-- The greatest stamp landed before a run is the greatest that any earlier run saw.
watermarks AS (
    SELECT runs.run_id, max(seen.modified_date) AS watermark
    FROM runs LEFT JOIN seen ON seen.run_id < runs.run_id
    GROUP BY runs.run_id
),
batches AS (
    SELECT run_id, started_at, run_id = 'r4' AS is_full, watermark, count(*) AS rows_loaded, max(modified_date) AS newest
    FROM seen JOIN watermarks USING (run_id)
    WHERE run_id = 'r4' OR watermark IS NULL OR modified_date > watermark
    GROUP BY run_id, started_at, watermark
)
SELECT 'erp' AS source_catalog, 'dbo' AS source_schema, 'tank' AS source_table, 'tank_id' AS pk_columns,
       'modified_date' AS watermark_column, CASE WHEN is_full THEN 'full' ELSE 'incr' END AS load_type, rows_loaded,
       CASE WHEN NOT is_full THEN replace(strftime(watermark, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') END AS last_watermark,
       replace(strftime(newest, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS new_watermark,
       run_id, strftime(started_at, '%Y-%m-%dT%H:%M:%S') AS load_timestamp,
       CASE WHEN is_full THEN 'dbo/tank/load_type=full'
            ELSE 'dbo/tank/load_type=incr/ingestion_date=' || started_at::DATE || '/run_id=' || run_id END AS landing_path
FROM batches
