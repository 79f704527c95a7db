-- decayed_ratings
WITH valid AS (
    SELECT user_id, movie_id, rating, make_timestamp(epoch * 1000000) AS ts
    FROM ratings
    WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND epoch IS NOT NULL AND epoch > 0
)
SELECT user_id, movie_id, rating, ts, CAST(year(ts) AS INTEGER) AS year,
       CASE WHEN year(ts) <= 2018 THEN rating / (2019 - year(ts)) END AS decayed
FROM valid
