-- ingest_user_tags
WITH tags_clean AS (
    SELECT user_id, movie_id, lower(tag) AS tag, make_timestamp(epoch * 1000000) AS ts
    FROM user_tags
    WHERE regexp_full_match(tag, '[A-Za-z0-9]+') AND epoch IS NOT NULL
)
SELECT user_id, movie_id, tag, ts FROM tags_clean
