-- hist_avg_ratings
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
, src AS (SELECT avg_rating AS v FROM raw_stats WHERE n_ratings > 10),
bins AS (SELECT * FROM (VALUES (1, 0.0e0, 1.0e0), (2, 1.0e0, 2.0e0), (3, 2.0e0, 3.0e0), (4, 3.0e0, 4.0e0), (5, 4.0e0, 5.0e0)) AS b(bin, lo, hi))
SELECT CAST(b.bin AS INTEGER) AS bin, b.lo, b.hi, count(s.v) AS n_items
FROM bins b LEFT JOIN src s ON s.v > b.lo AND s.v <= b.hi
GROUP BY b.bin, b.lo, b.hi ORDER BY b.bin
