-- The ledger as read back from its routed database.
SELECT * FROM ledger
