-- Failed runs by the class of their error.
WITH runs AS (SELECT DISTINCT * FROM ingestion_ledger),
failures AS (
    SELECT *, CASE WHEN contains(error_message, ': ') THEN split_part(error_message, ': ', 1) ELSE 'unknown' END AS error_class,
           EXISTS (
               SELECT 1 FROM runs AS later
               WHERE later.load_status = 'SUCCESS' AND later.source_catalog = failed.source_catalog
                 AND later.source_schema = failed.source_schema AND later.source_table = failed.source_table
                 AND later.load_timestamp > failed.load_timestamp
                 AND later.load_timestamp <= failed.load_timestamp + INTERVAL 1 HOUR
           ) AS is_cured
    FROM runs AS failed
    WHERE load_status = 'FAILED'
)
SELECT error_class, count(*) AS failures, count(DISTINCT (source_catalog, source_schema, source_table)) AS tables_hit,
       min(load_timestamp) AS first_seen, max(load_timestamp) AS last_seen, count(*) FILTER (is_cured) AS cured,
       (rank() OVER (ORDER BY count(*) DESC))::INTEGER AS failure_rank
FROM failures
GROUP BY error_class
