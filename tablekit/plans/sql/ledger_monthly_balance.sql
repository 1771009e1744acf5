-- Monthly income, expense, net result and running balance.
WITH m AS (
  SELECT CAST(date_trunc('month', create_date) AS DATE) AS month,
    coalesce(sum(money) FILTER (type = 0), 0) AS income, coalesce(sum(money) FILTER (type = 1), 0) AS expense,
    count(*) AS records, count(*) FILTER (type NOT IN (0, 1)) AS unknown_type
  FROM ledger GROUP BY ALL
)
SELECT month, CAST(income AS DECIMAL(19,2)) AS income, CAST(expense AS DECIMAL(19,2)) AS expense,
  CAST(income - expense AS DECIMAL(19,2)) AS net,
  CAST(sum(income - expense) OVER (ORDER BY month) AS DECIMAL(19,2)) AS balance, records, unknown_type
FROM m
