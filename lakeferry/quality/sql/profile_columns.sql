-- Counts of every column's values, compared as text.
WITH columns AS (
    SELECT 'tank' AS table_name, column_name, column_type FROM (DESCRIBE tank)
    UNION ALL SELECT 'customer_address' AS table_name, column_name, column_type FROM (DESCRIBE customer_address)
    UNION ALL SELECT 'delivery_line_item' AS table_name, column_name, column_type FROM (DESCRIBE delivery_line_item)
),
cells AS (
    SELECT 'tank' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM tank) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customer_address' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_address) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'delivery_line_item' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM delivery_line_item) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counted AS (SELECT table_name, column_name, cell, count(*) AS uses FROM cells GROUP BY ALL)
SELECT table_name, column_name, coalesce(sum(uses), 0)::BIGINT AS row_count,
       coalesce(sum(uses) FILTER (cell IS NULL), 0)::BIGINT AS null_count, count(cell) AS distinct_count,
       coalesce(max(uses) FILTER (cell IS NOT NULL), 0) AS top_count,
       (max(length(cell)) FILTER (column_type = 'VARCHAR'))::INTEGER AS max_length
FROM columns LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name
