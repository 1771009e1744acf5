-- Each item's five most similar items.
WITH s AS ({item_similarity}), d AS (
  SELECT item_a AS item_id, item_b AS neighbor_id, sim, n FROM s
  UNION ALL SELECT item_b, item_a, sim, n FROM s
)
SELECT item_id, CAST(rank AS INTEGER) AS rank, neighbor_id, sim, n FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY sim DESC, neighbor_id) AS rank FROM d
) WHERE rank <= 5
