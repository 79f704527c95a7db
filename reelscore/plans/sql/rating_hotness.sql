-- rating_hotness
WITH valid AS (
    SELECT user_id, movie_id, rating, make_timestamp(epoch * 1000000) AS ts
    FROM ratings
    WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND epoch IS NOT NULL AND epoch > 0
),
hot AS (
    SELECT user_id, movie_id, rating, ts, weeks,
           CASE WHEN rating > 0 THEN greatest(ln(rating), 1.0e0) * exp(-8.0e0 * x * x) END AS hotness
    FROM (SELECT *, CAST(greatest(weeks - 1, 0) AS DOUBLE) AS x
          FROM (SELECT *, CAST(round(date_diff('day', CAST(ts AS DATE), DATE '2018-09-26') / 7.0e0) AS BIGINT) AS weeks
                FROM valid))
)
SELECT user_id, movie_id, rating, ts, weeks, hotness FROM hot
