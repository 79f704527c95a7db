-- hist_popularity_scores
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
dict AS (
    SELECT tag_id, max(trim(tag, ' ')) AS tag_name
    FROM genome_tags WHERE tag IS NOT NULL GROUP BY tag_id
),
labelled AS (
    SELECT s.movie_id, s.tag_id, d.tag_name, s.relevance
    FROM genome_scores s JOIN dict d ON s.tag_id = d.tag_id
),
raw_stats AS (
    SELECT a.movie_id, i.title, a.avg_rating, a.n_ratings
    FROM (SELECT movie_id, avg(rating) AS avg_rating, count(rating) AS n_ratings FROM valid GROUP BY movie_id) a
    JOIN items i ON a.movie_id = i.movie_id
),
raw_pairs AS (
    SELECT l.tag_id, l.tag_name, l.movie_id, l.relevance, s.avg_rating, s.n_ratings,
           ln(s.n_ratings) * s.avg_rating AS score
    FROM labelled l JOIN raw_stats s ON l.movie_id = s.movie_id
    WHERE l.relevance > 0.5e0
)
, src AS (SELECT score AS v FROM raw_pairs),
bins AS (SELECT * FROM (VALUES (1, 0.0e0, 5.0e0), (2, 5.0e0, 10.0e0), (3, 10.0e0, 15.0e0), (4, 15.0e0, 20.0e0), (5, 20.0e0, 30.0e0), (6, 30.0e0, 40.0e0), (7, 40.0e0, 60.0e0)) AS b(bin, lo, hi))
SELECT CAST(b.bin AS INTEGER) AS bin, b.lo, b.hi, count(s.v) AS n_pairs
FROM bins b LEFT JOIN src s ON s.v > b.lo AND s.v <= b.hi
GROUP BY b.bin, b.lo, b.hi ORDER BY b.bin
