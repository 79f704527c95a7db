-- load_tag_dictionary
WITH dict AS (
    SELECT tag_id, max(trim(tag, ' ')) AS tag_name
    FROM genome_tags WHERE tag IS NOT NULL GROUP BY tag_id
)
SELECT tag_id, tag_name FROM dict
