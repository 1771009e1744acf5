-- Ledger records of type 1.
SELECT * FROM ledger WHERE type = 1
