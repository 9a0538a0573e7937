-- The addresses that differ between 1 March and 21 March.
WITH runs(run_id, started_at) AS (
    VALUES ('old', TIMESTAMP '2025-03-01'),
           ('new', TIMESTAMP '2025-03-21')
),
seen AS (
    SELECT * EXCLUDE (row_end)
    FROM runs JOIN customer_address ON row_start <= started_at AND (row_end IS NULL OR row_end > started_at)
),
snapshots AS (
    SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY run_id, customer_id, address_id ORDER BY row_start DESC) = 1
),
compared AS (
    SELECT customer_id, address_id,
           CASE WHEN earlier.run_id IS NULL THEN 'insert' WHEN later.run_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
           [name FOR name IN [
               CASE WHEN earlier.address_kind IS DISTINCT FROM later.address_kind THEN 'address_kind' END,
               CASE WHEN earlier.street IS DISTINCT FROM later.street THEN 'street' END,
               CASE WHEN earlier.postal_code IS DISTINCT FROM later.postal_code THEN 'postal_code' END,
               CASE WHEN earlier.route_id IS DISTINCT FROM later.route_id THEN 'route_id' END,
               CASE WHEN earlier.access_notes IS DISTINCT FROM later.access_notes THEN 'access_notes' END
           ] IF name IS NOT NULL] AS differing,
           if(later.run_id IS NULL, earlier.address_kind, later.address_kind) AS address_kind,
           if(later.run_id IS NULL, earlier.street, later.street) AS street,
           if(later.run_id IS NULL, earlier.postal_code, later.postal_code) AS postal_code,
           if(later.run_id IS NULL, earlier.route_id, later.route_id) AS route_id,
           if(later.run_id IS NULL, earlier.access_notes, later.access_notes) AS access_notes
    FROM (FROM snapshots WHERE run_id = 'old') AS earlier
    FULL JOIN (FROM snapshots WHERE run_id = 'new') AS later USING (customer_id, address_id)
)
SELECT customer_id, address_id, change_type, if(change_type = 'update', differing, []) AS changed_columns,
       address_kind, street, postal_code, route_id, access_notes
FROM compared
WHERE change_type <> 'update' OR len(differing) > 0
