SELECT count(*) - count(track_id) AS null_track_ids FROM staged_tracks
