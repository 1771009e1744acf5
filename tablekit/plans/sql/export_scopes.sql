-- The ledger's exports by scope; the header alone gives no row.
SELECT 'current' AS scope, id, name, type, money, create_date FROM ({paginate_ledger})
UNION ALL SELECT 'selected', id, name, type, money, create_date FROM ({select_by_keys})
UNION ALL SELECT 'all', id, name, type, money, create_date FROM ledger
