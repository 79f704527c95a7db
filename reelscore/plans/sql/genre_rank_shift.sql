-- genre_rank_shift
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
)
, item_means AS (
    SELECT a.movie_id, a.raw_avg, a.decayed_avg
    FROM (SELECT movie_id, avg(rating) AS raw_avg,
                 avg(CASE WHEN year(ts) <= 2018 THEN rating / (2019 - year(ts)) END) AS decayed_avg
          FROM valid GROUP BY movie_id) a
    JOIN items i ON a.movie_id = i.movie_id
), labels AS (
    SELECT DISTINCT movie_id, unnest(categories) AS category FROM items
), per_genre AS (
    SELECT l.category, avg(b.raw_avg) AS raw_mean, avg(b.decayed_avg) AS decayed_mean
    FROM labels l JOIN item_means b ON l.movie_id = b.movie_id
    WHERE l.category IN ('Action', 'Adventure', 'Animation', 'Children', 'Comedy', 'Crime', 'Documentary',
                         'Drama', 'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance',
                         'Sci-Fi', 'Thriller', 'War', 'Western')
    GROUP BY l.category
    HAVING avg(b.raw_avg) IS NOT NULL AND avg(b.decayed_avg) IS NOT NULL
)
SELECT category, raw_mean, decayed_mean, rank_raw, rank_decayed, rank_raw - rank_decayed AS shift
FROM (SELECT *, CAST(row_number() OVER (ORDER BY round(raw_mean, 9) DESC, category) AS INTEGER) AS rank_raw,
              CAST(row_number() OVER (ORDER BY round(decayed_mean, 9) DESC, category) AS INTEGER) AS rank_decayed
      FROM per_genre)
