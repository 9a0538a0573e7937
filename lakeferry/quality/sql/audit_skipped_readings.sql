-- The fate of the readings that are new to each nightly run.
WITH runs AS (
    SELECT started_at, CASE WHEN started_at > TIMESTAMP '2025-02-19' THEN started_at - INTERVAL 1 DAY END AS previous_start,
           (SELECT max(reading_timestamp) FROM tank_reading WHERE row_start <= previous_start) AS watermark
    FROM generate_series(TIMESTAMP '2025-02-19', TIMESTAMP '2025-04-01', INTERVAL 1 DAY) AS nights(started_at)
)
SELECT started_at::DATE AS run_date, watermark AS watermark_before, count(row_start) AS new_rows,
       count(row_start) FILTER (watermark IS NULL OR reading_timestamp > watermark) AS landed_rows,
       count(*) FILTER (reading_timestamp = watermark) AS lost_ties,
       count(*) FILTER (reading_timestamp < watermark) AS lost_late,
       count(row_start) FILTER (watermark IS NOT NULL AND reading_timestamp IS NULL) AS lost_null
FROM runs LEFT JOIN tank_reading ON row_start <= started_at AND row_start > coalesce(previous_start, TIMESTAMP '-infinity')
GROUP BY started_at, watermark
