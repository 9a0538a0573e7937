-- What the landed stream holds, without the run ids, which are random.
SELECT *, 'incr' AS _ingest_load_type, 'erp.dbo.tank_reading' AS _ingest_source_table FROM tank_reading
