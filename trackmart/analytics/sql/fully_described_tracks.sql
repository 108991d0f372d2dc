SELECT * EXCLUDE (_loaded_at) FROM staged_tracks
WHERE artist_name IS NOT NULL AND album_name IS NOT NULL AND genre IS NOT NULL
