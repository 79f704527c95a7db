-- rating_count_densities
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
, series AS (
    SELECT 'log_count' AS series, ln(n_ratings) AS v FROM raw_stats
    UNION ALL
    SELECT 'low_count', CAST(n_ratings < 20 AS DOUBLE) FROM raw_stats
),
st AS (SELECT series, count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi FROM series GROUP BY series),
h AS (SELECT series, n, lo, hi, s * pow(CAST(n AS DOUBLE), -0.2e0) AS h FROM st WHERE n >= 2 AND s > 0),
grid AS (SELECT h.series, CAST(g.point AS INTEGER) AS point, h.lo - 3 * h.h + g.point * (h.hi - h.lo + 6 * h.h) / 199.0e0 AS x, h.h, h.n
         FROM h, range(0, 200) AS g(point))
SELECT grid.series, grid.point, grid.x,
       sum(exp(-0.5e0 * ((grid.x - r.v) / grid.h) * ((grid.x - r.v) / grid.h))) / (grid.n * grid.h * sqrt(2 * pi())) AS density
FROM grid JOIN series r ON r.series = grid.series
GROUP BY grid.series, grid.point, grid.x, grid.h, grid.n ORDER BY grid.series, grid.point
