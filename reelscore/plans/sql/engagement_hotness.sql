-- engagement_hotness
WITH latest AS (
    SELECT movie_id, arg_max(struct_pack(plays, downloads, likes, favourites), snapshot_at) AS r,
           max(snapshot_at) AS snapshot_at, max(uploaded_at) AS uploaded_at
    FROM movie_counters GROUP BY movie_id
), w AS (
    SELECT movie_id, snapshot_at,
           r.plays + 2 * r.downloads + 3 * r.likes + 4 * r.favourites AS weighted_count,
           CAST(round((DATE '2018-09-26' - DATE '1970-01-01' - floor(epoch(uploaded_at) / 86400)) / 7.0e0) AS BIGINT) AS weeks
    FROM latest
)
SELECT movie_id, snapshot_at, weighted_count, weeks,
       CASE WHEN weighted_count IS NOT NULL AND weeks IS NOT NULL
            THEN ln(greatest(weighted_count, 1)) * exp(-8.0e0 * greatest(weeks - 1, 0) * greatest(weeks - 1, 0)) END AS hotness
FROM w
