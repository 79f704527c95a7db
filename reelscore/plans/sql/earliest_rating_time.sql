-- earliest_rating_time
WITH valid AS (
    SELECT user_id, movie_id, rating, make_timestamp(epoch * 1000000) AS ts
    FROM ratings
    WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND epoch IS NOT NULL AND epoch > 0
)
SELECT min(ts) AS earliest_ts FROM valid
