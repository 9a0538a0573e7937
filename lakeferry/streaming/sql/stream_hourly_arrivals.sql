-- The readings of each clock hour.
SELECT date_trunc('hour', reading_timestamp) AS hour_start, count(*) AS reading_count,
       count(*) FILTER (row_start > reading_timestamp + INTERVAL 1 HOUR) AS late_count, max(row_start) AS last_arrival,
       min(level_pct) AS min_level, max(level_pct) AS max_level
FROM tank_reading
WHERE reading_timestamp IS NOT NULL
GROUP BY ALL
