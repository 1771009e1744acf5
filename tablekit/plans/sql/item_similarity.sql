-- Mean squared difference similarity of every item pair with a common rater.
WITH c AS ({clean_ratings})
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n,
       sum((a.rating - b.rating) * (a.rating - b.rating)) AS sum_sq,
       count(*) / (count(*) + sum((a.rating - b.rating) * (a.rating - b.rating))) AS sim
FROM c a JOIN c b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id
