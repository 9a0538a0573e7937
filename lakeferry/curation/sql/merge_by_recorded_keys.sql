-- Per table and run, the rows landed and the keys that no later run landed.
WITH runs(run_id, started_at) AS (
    VALUES ('r1', TIMESTAMP '2025-03-01'),
           ('r2', TIMESTAMP '2025-03-21')
),
tables(source_table) AS (VALUES ('tank'), ('customer_address'), ('delivery_line_item'), ('tank_reading')),
versions(source_table, row_key, stamp, row_start, row_end) AS (
    SELECT 'tank', json_array(tank_id), modified_date, row_start, row_end FROM tank
    UNION ALL SELECT 'customer_address', json_array(customer_id, address_id), modified_date, row_start, row_end
    FROM customer_address
    UNION ALL SELECT 'delivery_line_item', json_array(delivery_id, line_number), modified_date, row_start, row_end
    FROM delivery_line_item
    UNION ALL SELECT 'tank_reading', json_array(tank_id, sensor_id, reading_timestamp), reading_timestamp, row_start, NULL
    FROM tank_reading
),
seen AS (
    SELECT * EXCLUDE (row_end)
    FROM runs JOIN versions ON row_start <= started_at AND (row_end IS NULL OR row_end > started_at)
),
landed AS (
    SELECT * FROM seen
    QUALIFY run_id = 'r1' OR max(stamp) FILTER (run_id = 'r1') OVER (PARTITION BY source_table) IS NULL
         OR stamp > max(stamp) FILTER (run_id = 'r1') OVER (PARTITION BY source_table)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_table, row_key ORDER BY run_id DESC) AS place FROM landed
)
SELECT source_table, run_id, count(place) AS landed_rows, count(*) FILTER (place = 1) AS surviving_rows
FROM (FROM tables, runs) LEFT JOIN ranked USING (source_table, run_id)
GROUP BY ALL
