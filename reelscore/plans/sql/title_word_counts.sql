-- title_word_counts
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(lower(title), '[ \t\n\r\f\v]+')) AS word FROM movies WHERE title IS NOT NULL)
WHERE word <> '' GROUP BY word
