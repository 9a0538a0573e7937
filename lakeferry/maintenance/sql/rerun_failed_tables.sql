-- How the rerun of each failed or stale table ends.
WITH latest AS (
    SELECT source_catalog, source_schema, source_table, max(load_timestamp) AS started,
           max(load_timestamp) FILTER (load_status = 'SUCCESS') AS committed,
           max(last_watermark_value) FILTER (load_status = 'SUCCESS') AS watermark
    FROM ingestion_ledger GROUP BY ALL
),
entries AS (
    SELECT spec_id, source_catalog, source_schema, source_table, nullif(watermark_column, '') AS stamp_column,
           CASE WHEN load_type = 'incr' THEN watermark END AS since,
           CASE WHEN committed IS DISTINCT FROM started THEN 'failed' WHEN started < TIMESTAMP '2025-03-30' THEN 'stale' END AS reason
    FROM table_spec JOIN latest USING (source_catalog, source_schema, source_table)
    WHERE load_type = 'full' OR load_type = 'incr' AND watermark_column <> ''
    QUALIFY spec_id = min(spec_id) OVER (PARTITION BY source_catalog, source_schema, source_table)
),
stamp_columns(name, stamps) AS (
    VALUES ('fuel_customer', ['modified_date']), ('tank_reading', ['reading_timestamp', 'row_start']),
           ('tank', ['modified_date', 'row_start', 'row_end']), ('customer_address', ['modified_date', 'row_start', 'row_end']),
           ('delivery_line_item', ['modified_date', 'delivered_at', 'row_start', 'row_end']),
           ('delivery_route', []), ('product_catalog', []), ('price_tier', [])
),
owners AS (SELECT customer_id, district FROM fuel_customer),
districts AS (SELECT DISTINCT district FROM owners),
tanks AS (SELECT * FROM tank JOIN owners USING (customer_id) WHERE row_end IS NULL),
source_rows AS (
    SELECT 'fuel_customer' AS name, district, modified_date FROM fuel_customer
    UNION ALL BY NAME SELECT 'delivery_route' AS name, district FROM delivery_route
    UNION ALL BY NAME SELECT 'tank' AS name, district, modified_date, row_start FROM tanks
    UNION ALL BY NAME SELECT 'customer_address' AS name, district, modified_date, row_start
        FROM customer_address JOIN owners USING (customer_id) WHERE row_end IS NULL
    UNION ALL BY NAME SELECT 'delivery_line_item' AS name, district, modified_date, delivered_at, row_start
        FROM delivery_line_item JOIN owners USING (customer_id) WHERE row_end IS NULL
    UNION ALL BY NAME SELECT 'tank_reading' AS name, district, reading_timestamp, row_start
        FROM tank_reading JOIN (SELECT DISTINCT tank_id, district FROM tanks) USING (tank_id)
    UNION ALL BY NAME SELECT 'product_catalog' AS name, district FROM product_catalog, districts
    UNION ALL BY NAME SELECT 'price_tier' AS name, district FROM price_tier, districts
),
due AS (
    SELECT entries.*, coalesce(source_catalog = 'erp' AND source_schema IN (SELECT district FROM districts)
           AND name IS NOT NULL AND (stamp_column IS NULL OR list_contains(stamps, stamp_column)), false) AS runs
    FROM entries LEFT JOIN stamp_columns ON name = source_table WHERE reason IS NOT NULL
),
landed AS (
    SELECT spec_id, count(*) AS size, max(stamp) AS reached
    FROM (SELECT spec_id, since, CASE stamp_column WHEN 'modified_date' THEN modified_date WHEN 'row_start' THEN row_start
                 WHEN 'delivered_at' THEN delivered_at WHEN 'reading_timestamp' THEN reading_timestamp END AS stamp
          FROM due JOIN source_rows ON name = source_table AND district = source_schema WHERE runs)
    WHERE since IS NULL OR stamp > since GROUP BY spec_id
)
SELECT spec_id, reason, CASE WHEN runs THEN 'SUCCESS' ELSE 'FAILED' END AS load_status, coalesce(size, 0) AS rows_loaded,
       CASE WHEN runs THEN coalesce(reached, since) END AS last_watermark_value
FROM due LEFT JOIN landed USING (spec_id)
