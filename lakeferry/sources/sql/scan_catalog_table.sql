-- The whole table, unchanged.
SELECT * FROM tank
