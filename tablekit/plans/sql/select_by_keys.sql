-- Ledger records whose id is selected.
SELECT * FROM ledger WHERE id IN (1, 2, 3, 10000000001, 999999999999)
