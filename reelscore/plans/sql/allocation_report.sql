-- allocation_report
WITH valid AS (
    SELECT user_id, movie_id, rating, make_timestamp(epoch * 1000000) AS ts
    FROM ratings
    WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND epoch IS NOT NULL AND epoch > 0
),
items AS (
    SELECT movie_id,
           trim(regexp_replace(title, '\(([0-9]{4})\)', '', 'g'), ' ') AS title,
           CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS release_year,
           string_split(genres, '|') AS categories
    FROM movies
    WHERE title IS NOT NULL AND genres IS NOT NULL AND genres <> ''
      AND NOT regexp_full_match(title, '\([0-9]{4}\)')
),
dict AS (
    SELECT tag_id, max(trim(tag, ' ')) AS tag_name
    FROM genome_tags WHERE tag IS NOT NULL GROUP BY tag_id
),
labelled AS (
    SELECT s.movie_id, s.tag_id, d.tag_name, s.relevance
    FROM genome_scores s JOIN dict d ON s.tag_id = d.tag_id
),
dec_stats AS (
    SELECT a.movie_id, i.title, a.avg_rating, a.n_ratings, a.sd_rating,
           CASE WHEN a.avg_rating <> 0 THEN a.sd_rating / a.avg_rating END AS cv
    FROM (SELECT movie_id, avg(d) AS avg_rating, count(d) AS n_ratings, stddev_pop(d) AS sd_rating
          FROM (SELECT movie_id,
                       CASE WHEN year(ts) <= 2018 THEN rating / (2019 - year(ts)) END AS d
                FROM valid)
          GROUP BY movie_id) a
    JOIN items i ON a.movie_id = i.movie_id
),
dec_pairs AS (
    SELECT l.tag_id, l.tag_name, l.movie_id, l.relevance, s.avg_rating, s.n_ratings,
           CASE WHEN s.n_ratings > 0 THEN ln(s.n_ratings) * s.avg_rating END AS score
    FROM labelled l JOIN dec_stats s ON l.movie_id = s.movie_id
    WHERE l.relevance > 0.5e0
),
reliability AS (
    SELECT p.tag_id, d.tag_name, avg(p.score) AS mean_score, stddev_pop(p.score) AS sd_score,
           CASE WHEN stddev_pop(p.score) > 1e-10 * abs(avg(p.score)) THEN avg(p.score) / stddev_pop(p.score) END AS reliability
    FROM dec_pairs p JOIN dict d ON p.tag_id = d.tag_id
    GROUP BY p.tag_id, d.tag_name
),
members AS (
    SELECT s.movie_id, s.title, g.category, s.avg_rating, s.n_ratings, s.sd_rating, s.cv
    FROM (SELECT DISTINCT movie_id, unnest(categories) AS category FROM items) g
    JOIN dec_stats s ON g.movie_id = s.movie_id
    WHERE g.category IN ('Action', 'Adventure', 'Animation', 'Children', 'Comedy', 'Crime', 'Documentary',
                         'Drama', 'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance',
                         'Sci-Fi', 'Thriller', 'War', 'Western')
)
SELECT 'tag' AS kind, tag_id AS id, tag_name AS name, reliability AS score,
       CASE WHEN sum(excess) OVER () <> 0 THEN excess / sum(excess) OVER () * 100 END AS allocation
FROM (SELECT *, (reliability - 2.5e0) / 2.5e0 * 100 AS excess FROM reliability WHERE reliability >= 2.5e0)
UNION ALL
SELECT 'category', CAST(NULL AS BIGINT), category, avg(avg_rating), avg(avg_rating) / 18 * 100
FROM members GROUP BY category
