-- The markers are spelled out in both cases, because case-blind matching would also take the Kelvin sign for a k.
WITH marker(pattern) AS (VALUES ('([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]=|[Pp][Ww][Dd]=|[Tt][Oo][Kk][Ee][Nn]=)[^;&) \t\r\n]+')),
errors AS (SELECT DISTINCT run_id, load_status, error_message AS raw FROM ingestion_ledger WHERE error_message IS NOT NULL)
SELECT run_id, load_status, regexp_replace(raw, pattern, '\1***', 'g') AS error_message,
       len(regexp_extract_all(raw, pattern))::INTEGER AS secrets
FROM errors, marker
