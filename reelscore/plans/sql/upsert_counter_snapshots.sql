-- upsert_counter_snapshots
SELECT movie_id, r.uploaded_at, r.snapshot_at, r.plays, r.downloads, r.likes, r.favourites
FROM (SELECT movie_id, arg_max(struct_pack(uploaded_at, snapshot_at, plays, downloads, likes, favourites), snapshot_at) AS r
      FROM movie_counters GROUP BY movie_id)
