-- Null and dangling values of each reference, among current rows.
WITH links(child_table, child_column) AS (
    VALUES ('tank', 'customer_id'),
           ('customer_address', 'customer_id'),
           ('delivery_line_item', 'customer_id'),
           ('tank_reading', 'tank_id'),
           ('delivery_line_item', 'tank_id'),
           ('customer_address', 'route_id'),
           ('delivery_line_item', 'product_id')
),
uses(child_table, child_column, target, is_known, is_row) AS (
    SELECT 'tank', 'customer_id', customer_id, customer_id IN (SELECT customer_id FROM fuel_customer), true
    FROM tank WHERE row_end IS NULL
    UNION ALL
    SELECT 'customer_address', 'customer_id', customer_id, customer_id IN (SELECT customer_id FROM fuel_customer), true
    FROM customer_address WHERE row_end IS NULL
    UNION ALL
    SELECT 'delivery_line_item', 'customer_id', customer_id, customer_id IN (SELECT customer_id FROM fuel_customer), true
    FROM delivery_line_item WHERE row_end IS NULL
    UNION ALL
    SELECT 'tank_reading', 'tank_id', tank_id, tank_id IN (SELECT tank_id FROM tank WHERE row_end IS NULL), true
    FROM tank_reading
    UNION ALL
    SELECT 'delivery_line_item', 'tank_id', tank_id, tank_id IN (SELECT tank_id FROM tank WHERE row_end IS NULL), true
    FROM delivery_line_item WHERE row_end IS NULL
    UNION ALL
    SELECT 'customer_address', 'route_id', route_id, route_id IN (SELECT route_id FROM delivery_route), true
    FROM customer_address WHERE row_end IS NULL
    UNION ALL
    SELECT 'delivery_line_item', 'product_id', product_id, product_id IN (SELECT product_id FROM product_catalog), true
    FROM delivery_line_item WHERE row_end IS NULL
)
SELECT child_table, child_column, count(is_row) AS child_rows, count(is_row) FILTER (target IS NULL) AS null_rows,
       count(target) FILTER (NOT is_known) AS dangling_rows, count(DISTINCT target) FILTER (NOT is_known) AS dangling_values
FROM links LEFT JOIN uses USING (child_table, child_column)
GROUP BY ALL
