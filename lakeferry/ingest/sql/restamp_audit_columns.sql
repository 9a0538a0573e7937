-- The landed customers under the lineage of a new run.
SELECT * REPLACE ('r9' AS _ingest_run_id, TIMESTAMP '2025-04-01 06:30:00' AS _ingest_load_ts,
                  'full' AS _ingest_load_type, 'erp.stage.landed_customer' AS _ingest_source_table)
FROM landed_customer
