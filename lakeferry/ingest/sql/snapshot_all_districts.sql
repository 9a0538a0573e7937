-- One manifest per district, all of the second night.
SELECT district, TIMESTAMP '2025-04-01' AS load_timestamp, count(*) AS rows_loaded, max(modified_date) AS new_watermark
FROM fuel_customer
GROUP BY district
