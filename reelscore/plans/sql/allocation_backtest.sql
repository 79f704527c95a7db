-- allocation_backtest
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
years AS (SELECT DISTINCT year(ts) AS y FROM valid),
stats AS (
    SELECT y.y, v.movie_id, ln(count(*)) * avg(v.rating / (y.y + 1 - year(v.ts))) AS score
    FROM valid v JOIN items i ON i.movie_id = v.movie_id JOIN years y ON year(v.ts) <= y.y
    GROUP BY y.y, v.movie_id
),
pairs AS (
    SELECT s.y, l.tag_id, l.movie_id, s.score
    FROM labelled l JOIN stats s ON s.movie_id = l.movie_id WHERE l.relevance > 0.5e0
),
reliability AS (
    SELECT y, tag_id, avg(score) / stddev_pop(score) AS reliability
    FROM pairs GROUP BY y, tag_id HAVING stddev_pop(score) > 1e-10 * abs(avg(score))
),
kept AS (
    SELECT y, tag_id, excess / nullif(sum(excess) OVER (PARTITION BY y), 0) * 100 AS allocation
    FROM (SELECT *, (reliability - 2.5e0) / 2.5e0 AS excess FROM reliability WHERE reliability >= 2.5e0)
),
own AS (SELECT DISTINCT y, tag_id, movie_id, score FROM pairs WHERE score > 0),
parts AS (
    SELECT o.y, o.movie_id, k.allocation * o.score / sum(o.score) OVER (PARTITION BY o.y, o.tag_id) AS part
    FROM own o JOIN kept k ON k.tag_id = o.tag_id AND k.y = o.y WHERE k.allocation IS NOT NULL
),
picks AS (SELECT y, movie_id, sum(part) AS allocation FROM parts GROUP BY y, movie_id),
yearly AS (
    SELECT year(v.ts) AS y, v.movie_id, avg(v.rating) AS outcome
    FROM valid v JOIN items i ON i.movie_id = v.movie_id GROUP BY year(v.ts), v.movie_id
),
outcomes AS (
    SELECT y - 1 AS y, movie_id, outcome
    FROM (SELECT *, min(y) OVER (PARTITION BY movie_id) AS first_year FROM yearly) WHERE first_year < y
),
everything AS (SELECT y, avg(outcome) AS all_rating FROM outcomes GROUP BY y),
picked AS (
    SELECT p.y, count(*) AS n_picked, sum(p.allocation * o.outcome) / nullif(sum(p.allocation), 0) AS picked_rating
    FROM picks p JOIN outcomes o ON o.y = p.y AND o.movie_id = p.movie_id GROUP BY p.y
)
SELECT CAST(p.y AS INTEGER) AS year, p.n_picked, p.picked_rating, e.all_rating, p.picked_rating - e.all_rating AS lift
FROM picked p JOIN everything e ON e.y = p.y ORDER BY year
