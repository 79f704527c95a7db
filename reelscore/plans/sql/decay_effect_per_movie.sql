-- decay_effect_per_movie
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
),
dec_stats AS (
    SELECT a.movie_id, i.title, a.avg_rating, a.n_ratings, a.sd_rating,
           CASE WHEN a.avg_rating <> 0 THEN a.sd_rating / a.avg_rating END AS cv
    FROM (SELECT movie_id, avg(d) AS avg_rating, count(d) AS n_ratings, stddev_pop(d) AS sd_rating
          FROM (SELECT movie_id,
                       CASE WHEN year(ts) <= 2018 THEN rating / (2019 - year(ts)) END AS d
                FROM valid)
          GROUP BY movie_id) a
    JOIN items i ON a.movie_id = i.movie_id
)
SELECT r.movie_id, r.title, r.avg_rating AS raw_avg, r.n_ratings AS raw_n, d.avg_rating AS decayed_avg,
       d.n_ratings AS decayed_n, CASE WHEN r.avg_rating <> 0 THEN d.avg_rating / r.avg_rating END AS ratio
FROM raw_stats r JOIN dec_stats d ON r.movie_id = d.movie_id
