-- similar_movies_genome
WITH dict AS (
    SELECT tag_id, max(trim(tag, ' ')) AS tag_name
    FROM genome_tags WHERE tag IS NOT NULL GROUP BY tag_id
)
, v AS (
    SELECT movie_id, tag_id, coalesce(max(relevance), 0.0e0) AS r
    FROM genome_scores WHERE tag_id IN (SELECT tag_id FROM dict) GROUP BY movie_id, tag_id
), n AS (
    SELECT movie_id, sqrt(sum(r * r)) AS norm FROM v GROUP BY movie_id HAVING sqrt(sum(r * r)) > 0
), s AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, sum(a.r * b.r) / (na.norm * nb.norm) AS similarity
    FROM v a JOIN v b ON a.tag_id = b.tag_id AND a.movie_id <> b.movie_id
    JOIN n na ON a.movie_id = na.movie_id JOIN n nb ON b.movie_id = nb.movie_id
    GROUP BY a.movie_id, b.movie_id, na.norm, nb.norm
)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, other_movie_id, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id) AS rank FROM s)
WHERE rank <= 10
