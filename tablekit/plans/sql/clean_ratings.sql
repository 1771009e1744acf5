-- One current rating per user and item: latest time, then greater rating.
SELECT user_id, item_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) = 1
