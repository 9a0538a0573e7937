-- Each district's next increment, from the watermark in the existing ledger.
WITH watermarks AS (
    SELECT source_schema AS district, max(last_watermark_value) AS previous_watermark
    FROM ingestion_ledger
    WHERE load_status = 'SUCCESS' AND source_catalog = 'erp' AND source_table = 'fuel_customer'
    GROUP BY ALL
),
customers AS (
    SELECT *, previous_watermark IS NULL OR modified_date > previous_watermark AS lands
    FROM fuel_customer LEFT JOIN watermarks USING (district)
)
SELECT district, previous_watermark, count(*) FILTER (lands) AS rows_loaded,
       coalesce(max(modified_date) FILTER (lands), previous_watermark) AS last_watermark_value
FROM customers
GROUP BY district, previous_watermark
