-- hist_equal_width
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
raw_stats AS (
    SELECT a.movie_id, i.title, a.avg_rating, a.n_ratings
    FROM (SELECT movie_id, avg(rating) AS avg_rating, count(rating) AS n_ratings FROM valid GROUP BY movie_id) a
    JOIN items i ON a.movie_id = i.movie_id
)
, b AS (SELECT CAST(min(n_ratings) AS DOUBLE) AS lo, CAST(max(n_ratings) AS DOUBLE) AS hi FROM raw_stats),
p AS (SELECT lo, hi, CASE WHEN lo = hi THEN 1 ELSE 5 END AS nb,
             hi - lo AS span FROM b),
grid AS (SELECT CAST(g.bin AS INTEGER) AS bin, p.* FROM p, range(1, 6) AS g(bin) WHERE g.bin <= p.nb),
binned AS (
    SELECT CASE WHEN p.lo = p.hi THEN 1
                ELSE least(CAST(floor((CAST(s.n_ratings AS DOUBLE) - p.lo) * 5.0e0 / p.span) AS INTEGER) + 1, 5) END AS bin
    FROM raw_stats s, p
)
SELECT grid.bin, grid.lo + (grid.bin - 1.0e0) * grid.span / 5.0e0 AS bin_lo,
       CASE WHEN grid.bin = grid.nb THEN grid.hi ELSE grid.lo + grid.bin * grid.span / 5.0e0 END AS bin_hi,
       (SELECT count(*) FROM binned WHERE binned.bin = grid.bin) AS n_items
FROM grid ORDER BY grid.bin
