-- category_member_ids
WITH items AS (
    SELECT movie_id,
           trim(regexp_replace(title, '\(([0-9]{4})\)', '', 'g'), ' ') AS title,
           CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS release_year,
           string_split(genres, '|') AS categories
    FROM movies
    WHERE title IS NOT NULL AND genres IS NOT NULL AND genres <> ''
      AND NOT regexp_full_match(title, '\([0-9]{4}\)')
)
SELECT movie_id FROM items WHERE list_contains(categories, 'Children')
