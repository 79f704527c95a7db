-- rating_count_box_stats
WITH valid AS (
    SELECT user_id, movie_id, rating, make_timestamp(epoch * 1000000) AS ts
    FROM ratings
    WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND epoch IS NOT NULL AND epoch > 0
),
items AS (
    SELECT movie_id,
           trim(regexp_replace(title, '\(([0-9]{4})\)', '', 'g'), ' ') AS title,
           CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS release_year,
           string_split(genres, '|') AS categories
    FROM movies
    WHERE title IS NOT NULL AND genres IS NOT NULL AND genres <> ''
      AND NOT regexp_full_match(title, '\([0-9]{4}\)')
),
raw_stats AS (
    SELECT a.movie_id, i.title, a.avg_rating, a.n_ratings
    FROM (SELECT movie_id, avg(rating) AS avg_rating, count(rating) AS n_ratings FROM valid GROUP BY movie_id) a
    JOIN items i ON a.movie_id = i.movie_id
)
, q AS (SELECT count(*) AS n,
               quantile_cont(CAST(n_ratings AS DOUBLE), 0.25) AS q1,
               quantile_cont(CAST(n_ratings AS DOUBLE), 0.5) AS median,
               quantile_cont(CAST(n_ratings AS DOUBLE), 0.75) AS q3 FROM raw_stats)
SELECT q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       (SELECT min(CAST(n_ratings AS DOUBLE)) FROM raw_stats WHERE n_ratings >= q.q1 - 1.5e0 * (q.q3 - q.q1)) AS whisker_low,
       (SELECT max(CAST(n_ratings AS DOUBLE)) FROM raw_stats WHERE n_ratings <= q.q3 + 1.5e0 * (q.q3 - q.q1)) AS whisker_high,
       (SELECT count(*) FROM raw_stats WHERE n_ratings < q.q1 - 1.5e0 * (q.q3 - q.q1)
                                          OR n_ratings > q.q3 + 1.5e0 * (q.q3 - q.q1)) AS n_outliers
FROM q
