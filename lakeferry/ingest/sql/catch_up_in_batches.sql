-- Batches of a tenth of the dated readings, each extended over the ties with its last one.
WITH RECURSIVE ranked AS (
    SELECT reading_timestamp, row_number() OVER (ORDER BY reading_timestamp) AS place,
           count(*) OVER (ORDER BY reading_timestamp) AS through
    FROM tank_reading
    WHERE reading_timestamp IS NOT NULL
),
sizes AS (
    SELECT count(reading_timestamp) AS dated, count(*) - count(reading_timestamp) AS undated,
           (count(reading_timestamp) + 9) // 10 AS batch_rows
    FROM tank_reading
),
batches(round_no, done, taken, watermark) AS (
    SELECT 0, 0::BIGINT, 0::BIGINT, NULL::TIMESTAMP
    UNION ALL
    SELECT round_no + 1, through, through - done, reading_timestamp
    FROM batches, sizes, ranked
    WHERE done < dated AND place = least(done + batch_rows, dated)
)
SELECT greatest(round_no, 1) AS round_no, taken + CASE WHEN round_no <= 1 THEN undated ELSE 0 END AS rows_loaded,
       watermark AS last_watermark_value
FROM batches, sizes
WHERE round_no > 0 OR dated = 0 AND undated > 0
