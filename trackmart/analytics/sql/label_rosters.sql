SELECT DISTINCT label, artist_name FROM staged_tracks
WHERE label IS NOT NULL AND artist_name IS NOT NULL
