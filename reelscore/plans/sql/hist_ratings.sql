-- hist_ratings
WITH valid AS (
    SELECT user_id, movie_id, rating, make_timestamp(epoch * 1000000) AS ts
    FROM ratings
    WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND epoch IS NOT NULL AND epoch > 0
)
, src AS (SELECT rating AS v FROM valid),
bins AS (SELECT * FROM (VALUES (1, 0.0e0, 1.0e0), (2, 1.0e0, 2.0e0), (3, 2.0e0, 3.0e0), (4, 3.0e0, 4.0e0), (5, 4.0e0, 5.0e0)) AS b(bin, lo, hi))
SELECT CAST(b.bin AS INTEGER) AS bin, b.lo, b.hi, count(s.v) AS n_ratings
FROM bins b LEFT JOIN src s ON s.v > b.lo AND s.v <= b.hi
GROUP BY b.bin, b.lo, b.hi ORDER BY b.bin
