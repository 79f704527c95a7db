-- movie_hotness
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
hot AS (
    SELECT user_id, movie_id, rating, ts, weeks,
           CASE WHEN rating > 0 THEN greatest(ln(rating), 1.0e0) * exp(-8.0e0 * x * x) END AS hotness
    FROM (SELECT *, CAST(greatest(weeks - 1, 0) AS DOUBLE) AS x
          FROM (SELECT *, CAST(round(date_diff('day', CAST(ts AS DATE), DATE '2018-09-26') / 7.0e0) AS BIGINT) AS weeks
                FROM valid))
)
SELECT h.movie_id, i.title, count(*) AS n_ratings, coalesce(sum(h.hotness), 0.0e0) AS hot_sum
FROM hot h JOIN items i ON h.movie_id = i.movie_id
GROUP BY h.movie_id, i.title ORDER BY hot_sum DESC, h.movie_id
