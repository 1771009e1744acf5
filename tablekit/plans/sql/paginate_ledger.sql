-- Page 3 of the ledger by money then id, both descending.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY money DESC, id DESC) AS position, id, name, type, money, create_date
  FROM ledger
) WHERE position BETWEEN 21 AND 30
