SELECT * REPLACE (TIMESTAMPTZ '2026-05-24 02:00:00+00' AS _loaded_at) FROM staged_tracks
