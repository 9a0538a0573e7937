-- How each entry of a known load type would be read and where it would land.
WITH keyed AS (
    SELECT *, [regexp_replace(piece, '^ +| +$', '', 'g') FOR piece IN string_split(coalesce(pk_columns, ''), ',')
               IF NOT regexp_full_match(piece, ' *')] AS key_columns
    FROM table_spec
    WHERE load_type IN ('full', 'incr')
),
sliced AS (
    SELECT *, CASE WHEN len(key_columns) > 0 AND regexp_full_match(num_partitions, ' *[0-9]{1,9} *')
                   THEN greatest(num_partitions::INTEGER, 1) ELSE 1 END AS slices
    FROM keyed
)
SELECT spec_id, key_columns, slices, CASE WHEN slices > 1 THEN 'database' ELSE 'catalog' END AS read_route,
       (SELECT max(last_watermark_value) FROM ingestion_ledger AS ledger
        WHERE sliced.load_type = 'incr' AND load_status = 'SUCCESS' AND ledger.source_catalog = sliced.source_catalog
          AND ledger.source_schema = sliced.source_schema AND ledger.source_table = sliced.source_table) AS watermark,
       landing_root || '/' || source_schema || '/' || source_table || '/load_type=' || load_type
           || CASE WHEN load_type = 'incr' THEN '/ingestion_date=2025-04-01/run_id=next' ELSE '' END AS target_folder
FROM sliced
