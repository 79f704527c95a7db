-- unmatched_ratings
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
)
SELECT v.movie_id, count(*) AS n_ratings, v.movie_id IN (SELECT movie_id FROM movies) AS in_catalogue
FROM valid v
WHERE v.movie_id NOT IN (SELECT movie_id FROM items)
GROUP BY v.movie_id
ORDER BY n_ratings DESC, v.movie_id
