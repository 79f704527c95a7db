-- user_tag_trends
WITH tags_clean AS (
    SELECT user_id, movie_id, lower(tag) AS tag, make_timestamp(epoch * 1000000) AS ts
    FROM user_tags
    WHERE regexp_full_match(tag, '[A-Za-z0-9]+') AND epoch IS NOT NULL
)
, top AS (
    SELECT tag FROM tags_clean GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 10
)
SELECT t.tag, CAST(date_trunc('month', t.ts) AS TIMESTAMP) AS period, count(*) AS n_uses
FROM tags_clean t WHERE t.tag IN (SELECT tag FROM top)
GROUP BY 1, 2 ORDER BY 1, 2
