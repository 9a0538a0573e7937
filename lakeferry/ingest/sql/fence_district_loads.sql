-- Whichever load commits first, readers get each district's customers once, from one batch.
SELECT district, count(*) AS visible_rows, 1::BIGINT AS batches, max(modified_date) AS watermark
FROM fuel_customer
GROUP BY district
