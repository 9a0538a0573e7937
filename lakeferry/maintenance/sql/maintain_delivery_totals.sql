-- The daily totals per product after each of four incremental runs, computed afresh from all landed lines.
WITH runs(run_id, started_at) AS (
    VALUES ('r1', TIMESTAMP '2025-03-01'),
           ('r2', TIMESTAMP '2025-03-11'),
           ('r3', TIMESTAMP '2025-03-21'),
           ('r4', TIMESTAMP '2025-04-01')
),
seen AS (
    SELECT DISTINCT * EXCLUDE (row_end)
    FROM runs JOIN delivery_line_item ON row_start <= started_at AND (row_end IS NULL OR row_end > started_at)
),
watermarks AS (
    SELECT runs.run_id, max(seen.modified_date) AS watermark
    FROM runs LEFT JOIN seen ON seen.run_id < runs.run_id
    GROUP BY runs.run_id
),
landed AS (
    SELECT seen.* FROM seen JOIN watermarks USING (run_id) WHERE watermark IS NULL OR modified_date > watermark
),
lines AS (
    SELECT runs.run_id AS after_run, landed.*
    FROM runs JOIN landed ON landed.run_id <= runs.run_id
    QUALIFY landed.run_id = max(landed.run_id) OVER (PARTITION BY runs.run_id, delivery_id, line_number)
)
SELECT after_run AS run_id, delivered_at::DATE AS delivery_date, product_id, count(*) AS line_count,
       sum(quantity)::DECIMAL(20, 1) AS total_quantity,
       sum(quantity::DECIMAL(20, 1) * unit_price)::DECIMAL(30, 5) AS total_amount
FROM lines GROUP BY ALL
