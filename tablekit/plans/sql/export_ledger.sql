-- The ledger's records, as the export must read back.
SELECT id, name, type, money, create_date FROM ledger
