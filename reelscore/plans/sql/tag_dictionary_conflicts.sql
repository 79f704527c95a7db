-- tag_dictionary_conflicts
SELECT tag_id, count(*) AS n_lines,
       list_sort(list(DISTINCT trim(tag, ' ')) FILTER (WHERE tag IS NOT NULL)) AS names,
       max(trim(tag, ' ')) AS kept
FROM genome_tags GROUP BY tag_id HAVING count(*) >= 2
