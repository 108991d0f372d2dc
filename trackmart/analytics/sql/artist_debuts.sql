SELECT artist_name, release_date, track_id, track_name
FROM staged_tracks
WHERE artist_name IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY artist_name ORDER BY release_date, track_id, track_name)
