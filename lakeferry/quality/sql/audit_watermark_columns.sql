-- What each update did to the change stamp.
WITH tables(table_name) AS (VALUES ('tank'), ('customer_address')),
versions(table_name, row_key, stamp, row_start, row_end) AS (
    SELECT 'tank', [tank_id], modified_date, row_start, row_end FROM tank
    UNION ALL SELECT 'customer_address', [customer_id, address_id], modified_date, row_start, row_end FROM customer_address
),
paired AS (
    SELECT *, row_number() OVER in_order > 1 AS is_update, lag(stamp) OVER in_order AS earlier,
           lead(row_start) OVER in_order IS NULL AS is_last
    FROM versions
    WINDOW in_order AS (PARTITION BY table_name, row_key ORDER BY row_start)
)
SELECT table_name, count(DISTINCT row_key) AS key_count, count(*) FILTER (is_update) AS updates,
       count(*) FILTER (is_update AND stamp IS NULL) AS stamp_null,
       count(stamp) FILTER (is_update AND (earlier IS NULL OR stamp > earlier)) AS stamp_advanced,
       count(*) FILTER (stamp = earlier) AS stamp_unchanged, count(*) FILTER (stamp < earlier) AS stamp_went_back,
       count(row_end) FILTER (is_last) AS deletes,
       count(*) FILTER (stamp > row_start + INTERVAL 24 HOURS) AS future_stamps
FROM tables LEFT JOIN paired USING (table_name)
GROUP BY table_name
