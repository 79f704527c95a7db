-- ratings_over_time
WITH valid AS (
    SELECT user_id, movie_id, rating, make_timestamp(epoch * 1000000) AS ts
    FROM ratings
    WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND epoch IS NOT NULL AND epoch > 0
)
SELECT CAST(date_trunc('month', ts) AS TIMESTAMP) AS period, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM valid GROUP BY 1 ORDER BY 1
