-- top_movies_by_score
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
SELECT CAST(row_number() OVER (ORDER BY score DESC, movie_id) AS INTEGER) AS rank, movie_id, title, avg_rating, n_ratings, score
FROM (SELECT movie_id, title, avg_rating, n_ratings, ln(n_ratings) * avg_rating AS score FROM raw_stats)
ORDER BY rank LIMIT 20
