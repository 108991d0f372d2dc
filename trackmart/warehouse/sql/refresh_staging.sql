SELECT * FROM staged_tracks
