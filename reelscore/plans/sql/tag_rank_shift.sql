-- tag_rank_shift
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
raw_stats AS (
    SELECT a.movie_id, i.title, a.avg_rating, a.n_ratings
    FROM (SELECT movie_id, avg(rating) AS avg_rating, count(rating) AS n_ratings FROM valid GROUP BY movie_id) a
    JOIN items i ON a.movie_id = i.movie_id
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
raw_pairs AS (
    SELECT l.tag_id, l.tag_name, l.movie_id, l.relevance, s.avg_rating, s.n_ratings,
           ln(s.n_ratings) * s.avg_rating AS score
    FROM labelled l JOIN raw_stats s ON l.movie_id = s.movie_id
    WHERE l.relevance > 0.5e0
)
, per_tag AS (
    SELECT r.tag_id, r.raw_score, d.decayed_score
    FROM (SELECT tag_id, avg(score) AS raw_score FROM raw_pairs GROUP BY tag_id) r
    JOIN (SELECT tag_id, avg(score) AS decayed_score FROM dec_pairs GROUP BY tag_id) d ON r.tag_id = d.tag_id
    WHERE r.raw_score IS NOT NULL AND d.decayed_score IS NOT NULL
)
SELECT p.tag_id, dict.tag_name, raw_score, decayed_score, rank_raw, rank_decayed, rank_raw - rank_decayed AS shift
FROM (SELECT *, CAST(row_number() OVER (ORDER BY round(raw_score, 9) DESC, tag_id) AS INTEGER) AS rank_raw,
              CAST(row_number() OVER (ORDER BY round(decayed_score, 9) DESC, tag_id) AS INTEGER) AS rank_decayed
      FROM per_tag) p JOIN dict ON p.tag_id = dict.tag_id
