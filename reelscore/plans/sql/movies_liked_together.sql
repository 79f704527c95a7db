-- movies_liked_together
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
latest AS (
    SELECT v.user_id, v.movie_id, max_by(v.rating, (v.ts, v.rating)) AS rating
    FROM valid v JOIN items i ON i.movie_id = v.movie_id GROUP BY v.user_id, v.movie_id
),
likes AS (SELECT user_id, movie_id FROM latest WHERE rating >= 4.0e0),
fans AS (SELECT movie_id, count(*) AS n FROM likes GROUP BY movie_id),
pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_common
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id HAVING count(*) >= 5
),
scored AS (
    SELECT p.*, p.n_common / CAST(f.n + g.n - p.n_common AS DOUBLE) AS similarity
    FROM pairs p JOIN fans f ON f.movie_id = p.movie_id JOIN fans g ON g.movie_id = p.other_movie_id
)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, other_movie_id, n_common, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id) AS rank FROM scored)
WHERE rank <= 10
