-- The distinct current lines, each with the first reason not to merge it.
WITH lines AS (SELECT * EXCLUDE (row_end), count(*) AS copies FROM delivery_line_item WHERE row_end IS NULL GROUP BY ALL)
SELECT *, CASE WHEN line_number IS NULL THEN 'null_key'
               WHEN count(*) OVER (PARTITION BY delivery_id, line_number) > 1 THEN 'key_conflict'
               WHEN modified_date IS NULL THEN 'null_stamp'
               WHEN modified_date > row_start + INTERVAL 24 HOURS THEN 'future_stamp' END AS reason
FROM lines
