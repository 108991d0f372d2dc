SELECT DISTINCT ON (track_id)
       * EXCLUDE (_loaded_at), count(*) OVER (PARTITION BY track_id) - 1 AS rows_dropped
FROM staged_tracks
WHERE track_id IS NOT NULL
ORDER BY stream_count DESC NULLS LAST, COLUMNS(*) NULLS FIRST
