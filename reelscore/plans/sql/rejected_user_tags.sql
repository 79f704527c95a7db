-- rejected_user_tags
SELECT user_id, movie_id, tag, epoch,
       CASE WHEN tag IS NULL THEN 'no tag' WHEN tag = '' THEN 'empty tag'
            WHEN NOT regexp_full_match(tag, '[A-Za-z0-9]+') THEN 'not alphanumeric' ELSE 'no epoch' END AS reason
FROM user_tags
WHERE tag IS NULL OR NOT regexp_full_match(tag, '[A-Za-z0-9]+') OR epoch IS NULL
