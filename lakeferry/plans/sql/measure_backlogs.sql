-- The rows visible on 1 April above the greatest stamp that was visible on 21 March.
WITH tables(table_name) AS (VALUES ('tank'), ('customer_address'), ('delivery_line_item'), ('tank_reading')),
versions(table_name, stamp, row_start, row_end) AS (
    SELECT 'tank', modified_date, row_start, row_end FROM tank
    UNION ALL SELECT 'customer_address', modified_date, row_start, row_end FROM customer_address
    UNION ALL SELECT 'delivery_line_item', modified_date, row_start, row_end FROM delivery_line_item
    UNION ALL SELECT 'tank_reading', reading_timestamp, row_start, NULL FROM tank_reading
),
watermarks AS (
    SELECT table_name,
           max(stamp) FILTER (row_start <= TIMESTAMP '2025-03-21' AND coalesce(row_end > TIMESTAMP '2025-03-21', true)) AS watermark
    FROM tables LEFT JOIN versions USING (table_name)
    GROUP BY table_name
)
SELECT watermarks.table_name, watermark, count(row_start) AS pending_rows, coalesce(max(stamp), watermark) AS next_watermark
FROM watermarks LEFT JOIN versions
  ON versions.table_name = watermarks.table_name AND (watermark IS NULL OR stamp > watermark)
 AND row_start <= TIMESTAMP '2025-04-01' AND coalesce(row_end > TIMESTAMP '2025-04-01', true)
GROUP BY watermarks.table_name, watermark
