-- Ledger expenses of 100.00 to under 5000.00 in the first half of 2024 mentioning travel.
SELECT * FROM ledger
WHERE money >= 100.00 AND money < 5000.00 AND type IN (1)
  AND create_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND create_date < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  AND contains(lower(name), 'travel')
