SELECT DISTINCT md5(artist_name) AS artist_id, artist_name, run_time AS updated_at
FROM ${warehouse.staged_at_build_time}
WHERE artist_name IS NOT NULL
