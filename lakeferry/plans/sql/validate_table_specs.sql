-- Each entry's first fault; of sound entries for one folder, the first keeps it.
WITH checked AS (
    SELECT *, CASE
        WHEN '' IN (coalesce(source_catalog, ''), coalesce(source_schema, ''), coalesce(source_table, ''),
                    coalesce(landing_root, '')) OR pk_columns IS NULL THEN 'missing_field'
        WHEN coalesce(load_type, '') NOT IN ('full', 'incr') THEN 'bad_load_type'
        WHEN load_type = 'incr' AND coalesce(watermark_column, '') = '' THEN 'no_watermark_column'
        WHEN NOT regexp_full_match(num_partitions, ' *[0-9]{1,9} *')
          OR regexp_full_match(num_partitions, ' *0+ *') THEN 'bad_partitions'
    END AS fault
    FROM table_spec
),
owned AS (
    SELECT *, min(spec_id) OVER (PARTITION BY fault, landing_root, source_schema, source_table, load_type) AS owner
    FROM checked
)
SELECT spec_id, coalesce(fault, CASE WHEN owner < spec_id THEN 'folder_clash' ELSE 'ok' END) AS verdict,
       CASE WHEN fault IS NULL AND owner < spec_id THEN owner END AS clashes_with
FROM owned
