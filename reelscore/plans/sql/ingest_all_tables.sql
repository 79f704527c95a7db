-- ingest_all_tables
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
tags_clean AS (
    SELECT user_id, movie_id, lower(tag) AS tag, make_timestamp(epoch * 1000000) AS ts
    FROM user_tags
    WHERE regexp_full_match(tag, '[A-Za-z0-9]+') AND epoch IS NOT NULL
),
dict AS (
    SELECT tag_id, max(trim(tag, ' ')) AS tag_name
    FROM genome_tags WHERE tag IS NOT NULL GROUP BY tag_id
),
labelled AS (
    SELECT s.movie_id, s.tag_id, d.tag_name, s.relevance
    FROM genome_scores s JOIN dict d ON s.tag_id = d.tag_id
)
SELECT 'ratings' AS table_name, (SELECT count(*) FROM ratings) AS rows_read, (SELECT count(*) FROM valid) AS rows_written,
       (SELECT count(*) FROM ratings) - (SELECT count(*) FROM valid) AS rows_dropped
UNION ALL
SELECT 'user_tags', (SELECT count(*) FROM user_tags), (SELECT count(*) FROM tags_clean),
       (SELECT count(*) FROM user_tags) - (SELECT count(*) FROM tags_clean)
UNION ALL
SELECT 'items', (SELECT count(*) FROM movies), (SELECT count(*) FROM items),
       (SELECT count(*) FROM movies) - (SELECT count(*) FROM items)
UNION ALL
SELECT 'tag_relevance', (SELECT count(*) FROM genome_scores), (SELECT count(*) FROM labelled),
       (SELECT count(*) FROM genome_scores) - (SELECT count(*) FROM labelled)
