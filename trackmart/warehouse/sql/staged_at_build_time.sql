SELECT * EXCLUDE (_loaded_at), TIMESTAMPTZ '2026-05-15 02:00:00+00' AS run_time FROM staged_tracks
