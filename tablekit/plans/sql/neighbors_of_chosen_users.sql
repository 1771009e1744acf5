-- The five most similar users of a few chosen ones.
SELECT * FROM ({similar_users}) WHERE user_id IN ('13321', '10000', '10003', 'nobody')
