-- rejected_movies
SELECT movie_id, title, genres,
       CASE WHEN title IS NULL THEN 'no title' WHEN genres IS NULL OR genres = '' THEN 'no genres'
            ELSE 'year only' END AS reason
FROM movies
WHERE title IS NULL OR genres IS NULL OR genres = '' OR regexp_full_match(title, '\([0-9]{4}\)')
