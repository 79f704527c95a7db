-- user_tag_frequency
WITH tags_clean AS (
    SELECT user_id, movie_id, lower(tag) AS tag, make_timestamp(epoch * 1000000) AS ts
    FROM user_tags
    WHERE regexp_full_match(tag, '[A-Za-z0-9]+') AND epoch IS NOT NULL
)
SELECT tag, count(*) AS n_uses, count(DISTINCT movie_id) AS n_movies, count(DISTINCT user_id) AS n_users
FROM tags_clean GROUP BY tag ORDER BY n_uses DESC, tag
