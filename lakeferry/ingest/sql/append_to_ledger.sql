-- Every ledger row, repeats included.
SELECT * FROM ingestion_ledger
