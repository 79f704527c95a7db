-- stream_yearly_tag_counts
WITH tags_clean AS (
    SELECT user_id, movie_id, lower(tag) AS tag, make_timestamp(epoch * 1000000) AS ts
    FROM user_tags
    WHERE regexp_full_match(tag, '[A-Za-z0-9]+') AND epoch IS NOT NULL
)
SELECT CAST(year(ts) AS INTEGER) AS year, count(tag) AS n_tags FROM tags_clean GROUP BY 1 ORDER BY 1
