-- Walks back from every end of a chain, one link at a time. Customers that are never reached are in or behind a loop.
WITH RECURSIVE reached(customer_id, survivor_id, hops) AS (
    SELECT customer_id, CASE WHEN merged_into_id IS NULL THEN customer_id END, 0
    FROM fuel_customer
    WHERE merged_into_id IS NULL OR merged_into_id NOT IN (SELECT customer_id FROM fuel_customer)
    UNION ALL
    SELECT merged.customer_id, survivor_id, hops + 1
    FROM reached JOIN fuel_customer AS merged ON merged.merged_into_id = reached.customer_id
)
SELECT customer_id, CASE WHEN hops IS NULL THEN 'loop' WHEN survivor_id IS NULL THEN 'dangling' ELSE 'resolved' END AS outcome,
       survivor_id, CASE WHEN survivor_id IS NOT NULL THEN hops END AS hops
FROM fuel_customer LEFT JOIN reached USING (customer_id)
