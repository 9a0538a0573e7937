-- The readings of the period that equal none that the regular runs landed.
WITH runs(run_id, started_at) AS (
    VALUES ('r1', TIMESTAMP '2025-03-01'),
           ('r2', TIMESTAMP '2025-03-11'),
           ('r3', TIMESTAMP '2025-03-21')
),
seen AS (
    SELECT * FROM runs JOIN tank_reading ON row_start <= started_at
),
-- The greatest stamp landed before a run is the greatest that any earlier run saw.
watermarks AS (
    SELECT runs.run_id, max(seen.reading_timestamp) AS watermark
    FROM runs LEFT JOIN seen ON seen.run_id < runs.run_id
    GROUP BY runs.run_id
),
landed AS (
    SELECT seen.* FROM seen JOIN watermarks USING (run_id) WHERE watermark IS NULL OR reading_timestamp > watermark
)
SELECT *, 'b1' AS _ingest_run_id
FROM tank_reading AS reading
WHERE row_start <= TIMESTAMP '2025-04-01'
  AND reading_timestamp >= TIMESTAMP '2025-02-25' AND reading_timestamp < TIMESTAMP '2025-03-15'
  AND NOT EXISTS (
      SELECT 1 FROM landed
      WHERE landed.tank_id IS NOT DISTINCT FROM reading.tank_id
        AND landed.sensor_id IS NOT DISTINCT FROM reading.sensor_id
        AND landed.reading_timestamp IS NOT DISTINCT FROM reading.reading_timestamp
        AND landed.level_pct IS NOT DISTINCT FROM reading.level_pct
        AND landed.temperature_c IS NOT DISTINCT FROM reading.temperature_c
        AND landed.alarm_codes IS NOT DISTINCT FROM reading.alarm_codes
        AND landed.raw_frame IS NOT DISTINCT FROM reading.raw_frame
        AND landed.row_start IS NOT DISTINCT FROM reading.row_start
  )
