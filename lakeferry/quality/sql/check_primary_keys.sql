-- Null and repeated keys among each table's current rows.
WITH tables(table_name) AS (
    SELECT unnest(['fuel_customer', 'tank', 'customer_address', 'delivery_line_item',
                   'tank_reading', 'product_catalog', 'delivery_route', 'price_tier'])
),
keys(table_name, is_null, uses) AS (
    SELECT 'fuel_customer', customer_id IS NULL, count(*)
    FROM fuel_customer GROUP BY customer_id
    UNION ALL
    SELECT 'tank', tank_id IS NULL, count(*)
    FROM tank WHERE row_end IS NULL GROUP BY tank_id
    UNION ALL
    SELECT 'customer_address', customer_id IS NULL OR address_id IS NULL, count(*)
    FROM customer_address WHERE row_end IS NULL GROUP BY customer_id, address_id
    UNION ALL
    SELECT 'delivery_line_item', delivery_id IS NULL OR line_number IS NULL, count(*)
    FROM delivery_line_item WHERE row_end IS NULL GROUP BY delivery_id, line_number
    UNION ALL
    SELECT 'tank_reading', tank_id IS NULL OR sensor_id IS NULL OR reading_timestamp IS NULL, count(*)
    FROM tank_reading GROUP BY tank_id, sensor_id, reading_timestamp
    UNION ALL
    SELECT 'product_catalog', product_id IS NULL, count(*)
    FROM product_catalog GROUP BY product_id
    UNION ALL
    SELECT 'delivery_route', route_id IS NULL, count(*)
    FROM delivery_route GROUP BY route_id
    UNION ALL
    SELECT 'price_tier', product_id IS NULL OR tier_code IS NULL OR effective_date IS NULL, count(*)
    FROM price_tier GROUP BY product_id, tier_code, effective_date
)
SELECT table_name, coalesce(sum(uses), 0)::BIGINT AS row_count,
       coalesce(sum(uses) FILTER (is_null), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (NOT is_null) AS distinct_keys, count(*) FILTER (NOT is_null AND uses > 1) AS repeated_keys,
       coalesce(max(uses) FILTER (NOT is_null), 0) AS max_rows_per_key, null_key_rows = 0 AND repeated_keys = 0 AS is_valid
FROM tables LEFT JOIN keys USING (table_name)
GROUP BY table_name
