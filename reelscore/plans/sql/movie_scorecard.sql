-- movie_scorecard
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
hot AS (
    SELECT user_id, movie_id, rating, ts, weeks,
           CASE WHEN rating > 0 THEN greatest(ln(rating), 1.0e0) * exp(-8.0e0 * x * x) END AS hotness
    FROM (SELECT *, CAST(greatest(weeks - 1, 0) AS DOUBLE) AS x
          FROM (SELECT *, CAST(round(date_diff('day', CAST(ts AS DATE), DATE '2018-09-26') / 7.0e0) AS BIGINT) AS weeks
                FROM valid))
)
, per_item AS (
    SELECT movie_id, avg(rating) AS raw_avg, count(*) AS raw_n,
           avg(CASE WHEN year(ts) <= 2018 THEN rating / (2019 - year(ts)) END) AS decayed_avg,
           count(CASE WHEN year(ts) <= 2018 THEN 1 END) AS decayed_n,
           coalesce(sum(hotness), 0.0e0) AS hot_sum
    FROM hot GROUP BY movie_id
), top AS (
    SELECT movie_id, list(tag_name ORDER BY relevance DESC, tag_id) AS top_tags
    FROM (SELECT DISTINCT movie_id, tag_id, tag_name, relevance FROM labelled WHERE relevance > 0.5e0) t
    WHERE (SELECT count(DISTINCT t2.tag_id) FROM labelled t2
           WHERE t2.movie_id = t.movie_id AND t2.relevance > 0.5e0
             AND (t2.relevance > t.relevance OR (t2.relevance = t.relevance AND t2.tag_id < t.tag_id))) < 3
    GROUP BY movie_id
), genres AS (
    SELECT movie_id, list(category ORDER BY pos) AS genres
    FROM (SELECT movie_id, category, min(pos) AS pos
          FROM (SELECT movie_id, unnest(categories) AS category, generate_subscripts(categories, 1) AS pos FROM items)
          WHERE category IN ('Action', 'Adventure', 'Animation', 'Children', 'Comedy', 'Crime', 'Documentary',
                             'Drama', 'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance',
                             'Sci-Fi', 'Thriller', 'War', 'Western')
          GROUP BY movie_id, category)
    GROUP BY movie_id
)
SELECT p.movie_id, i.title, i.release_year, coalesce(g.genres, []) AS genres, p.raw_avg, p.raw_n,
       p.decayed_avg, p.decayed_n, ln(p.raw_n) * p.raw_avg AS score, p.hot_sum, coalesce(t.top_tags, []) AS top_tags
FROM per_item p JOIN items i ON p.movie_id = i.movie_id
LEFT JOIN genres g ON p.movie_id = g.movie_id
LEFT JOIN top t ON p.movie_id = t.movie_id
