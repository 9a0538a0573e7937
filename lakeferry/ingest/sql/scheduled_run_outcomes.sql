-- The ledger of the scheduled job's two nights, without the run ids and folders, which are random.
WITH nights(load_timestamp) AS (VALUES (TIMESTAMP '2025-03-11'), (TIMESTAMP '2025-03-21')),
specs(source_table, pk_columns, watermark_column, load_type) AS (
    VALUES ('fuel_customer', 'customer_id', 'modified_date', 'incr'),
           ('tank', 'tank_id', 'modified_date', 'incr'),
           ('customer_address', 'customer_id,address_id', 'modified_date', 'incr'),
           ('tank_reading', 'tank_id,sensor_id,reading_timestamp', 'reading_timestamp', 'incr'),
           ('product_catalog', 'product_id', NULL, 'full'),
           ('delivery_route', 'route_id', NULL, 'full')
),
versions(source_table, stamp, row_start, row_end) AS (
    SELECT 'tank', modified_date, row_start, row_end FROM tank
    UNION ALL SELECT 'customer_address', modified_date, row_start, row_end FROM customer_address
    UNION ALL SELECT 'tank_reading', reading_timestamp, row_start, NULL FROM tank_reading
    UNION ALL SELECT 'fuel_customer', modified_date, NULL, NULL FROM fuel_customer
    UNION ALL SELECT 'product_catalog', NULL, NULL, NULL FROM product_catalog
    UNION ALL SELECT 'delivery_route', NULL, NULL, NULL FROM delivery_route
),
seen AS (
    SELECT * FROM nights JOIN versions
      ON coalesce(row_start <= load_timestamp, true) AND coalesce(row_end > load_timestamp, true)
),
runs AS (
    SELECT *, (SELECT max(stamp) FROM seen
               WHERE seen.source_table = specs.source_table AND seen.load_timestamp < nights.load_timestamp) AS earlier
    FROM specs, nights
)
SELECT 'erp' AS source_catalog, 'dbo' AS source_schema, runs.source_table, pk_columns, watermark_column,
       greatest(earlier, max(stamp)) AS last_watermark_value, count(seen.source_table) AS rows_loaded,
       runs.load_timestamp, load_type, 'SUCCESS' AS load_status, NULL::VARCHAR AS error_message
FROM runs LEFT JOIN seen
  ON seen.source_table = runs.source_table AND seen.load_timestamp = runs.load_timestamp
 AND (earlier IS NULL OR stamp > earlier)
GROUP BY runs.source_table, pk_columns, watermark_column, earlier, runs.load_timestamp, load_type
