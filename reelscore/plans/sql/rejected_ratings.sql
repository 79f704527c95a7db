-- rejected_ratings
SELECT user_id, movie_id, rating, epoch,
       CASE WHEN movie_id IS NULL THEN 'no movie_id' WHEN rating IS NULL THEN 'no rating'
            WHEN epoch IS NULL THEN 'no epoch' ELSE 'epoch not positive' END AS reason
FROM ratings
WHERE movie_id IS NULL OR rating IS NULL OR epoch IS NULL OR epoch <= 0
