-- Each current line with the last price that took effect on or before its day.
WITH lines AS (SELECT *, row_number() OVER () AS line_id FROM delivery_line_item WHERE row_end IS NULL)
SELECT delivery_id, line_number, lines.product_id, lines.tier_code, delivered_at, quantity, product_name,
       effective_date, list_price, (quantity::DECIMAL(20, 1) * list_price)::DECIMAL(20, 5) AS list_amount
FROM lines
LEFT JOIN price_tier AS prices
  ON prices.product_id = lines.product_id AND prices.tier_code = lines.tier_code AND effective_date <= delivered_at::DATE
LEFT JOIN product_catalog AS products ON products.product_id = lines.product_id
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY effective_date DESC) = 1
