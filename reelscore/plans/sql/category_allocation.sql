-- category_allocation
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
dec_stats AS (
    SELECT a.movie_id, i.title, a.avg_rating, a.n_ratings, a.sd_rating,
           CASE WHEN a.avg_rating <> 0 THEN a.sd_rating / a.avg_rating END AS cv
    FROM (SELECT movie_id, avg(d) AS avg_rating, count(d) AS n_ratings, stddev_pop(d) AS sd_rating
          FROM (SELECT movie_id,
                       CASE WHEN year(ts) <= 2018 THEN rating / (2019 - year(ts)) END AS d
                FROM valid)
          GROUP BY movie_id) a
    JOIN items i ON a.movie_id = i.movie_id
),
members AS (
    SELECT s.movie_id, s.title, g.category, s.avg_rating, s.n_ratings, s.sd_rating, s.cv
    FROM (SELECT DISTINCT movie_id, unnest(categories) AS category FROM items) g
    JOIN dec_stats s ON g.movie_id = s.movie_id
    WHERE g.category IN ('Action', 'Adventure', 'Animation', 'Children', 'Comedy', 'Crime', 'Documentary',
                         'Drama', 'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance',
                         'Sci-Fi', 'Thriller', 'War', 'Western')
)
SELECT category, avg(avg_rating) AS mean_rating, count(*) AS n_items, avg(avg_rating) / 18 * 100 AS allocation
FROM members GROUP BY category ORDER BY allocation DESC NULLS LAST, category
