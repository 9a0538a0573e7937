-- Each existing tank with its customer's name and its latest usable reading.
WITH tanks AS (
    SELECT * FROM tank WHERE row_end IS NULL QUALIFY row_number() OVER (PARTITION BY tank_id ORDER BY row_start DESC) = 1
),
levels AS (
    SELECT * FROM tank_reading
    WHERE reading_timestamp <= TIMESTAMP '2025-04-01' AND level_pct BETWEEN 0 AND 100
    QUALIFY row_number() OVER (PARTITION BY tank_id ORDER BY reading_timestamp DESC, row_start DESC, level_pct DESC) = 1
)
SELECT tank_id, customer_id, customer_name, capacity_gal, reading_timestamp, level_pct
FROM tanks LEFT JOIN fuel_customer USING (customer_id) LEFT JOIN levels USING (tank_id)
