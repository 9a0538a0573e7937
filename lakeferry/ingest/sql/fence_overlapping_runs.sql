-- Each run, whether it commits, and the start of the last run that had committed when it looked up its watermark.
WITH runs(run_id, started_at, commits, follows) AS (
    VALUES ('r1', TIMESTAMP '2025-03-01', true, NULL),
           ('r2', TIMESTAMP '2025-03-01', false, NULL),
           ('r3', TIMESTAMP '2025-03-11', false, TIMESTAMP '2025-03-01'),
           ('r4', TIMESTAMP '2025-03-12', true, TIMESTAMP '2025-03-01'),
           ('r5', TIMESTAMP '2025-03-21', true, TIMESTAMP '2025-03-12')
),
lookups AS (
    SELECT *, (SELECT max(reading_timestamp) FROM tank_reading WHERE row_start <= follows) AS previous_watermark
    FROM runs
),
written AS (
    SELECT run_id, commits, previous_watermark, count(tank_id) AS rows_loaded, max(reading_timestamp) AS newest
    FROM lookups LEFT JOIN tank_reading
        ON row_start <= started_at AND (previous_watermark IS NULL OR reading_timestamp > previous_watermark)
    GROUP BY ALL
)
SELECT run_id, CASE WHEN commits THEN 'SUCCESS' ELSE 'FAILED' END AS load_status, previous_watermark, rows_loaded,
       CASE WHEN commits THEN greatest(previous_watermark, newest) END AS last_watermark_value,
       CASE WHEN commits THEN rows_loaded ELSE 0 END AS visible_rows
FROM written
