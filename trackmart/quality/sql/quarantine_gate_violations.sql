SELECT * EXCLUDE (_loaded_at), concat_ws(',',
    CASE WHEN track_id IS NULL THEN 'null_track_ids' END,
    CASE WHEN count(*) OVER (PARTITION BY track_id) > 1 THEN 'duplicate_track_ids' END,
    CASE WHEN duration_ms <= 0 THEN 'invalid_duration' END,
    CASE WHEN popularity NOT BETWEEN 0 AND 100 THEN 'invalid_popularity' END,
    CASE WHEN danceability NOT BETWEEN 0 AND 1 THEN 'invalid_danceability' END) AS failed_checks
FROM staged_tracks
QUALIFY failed_checks <> ''
