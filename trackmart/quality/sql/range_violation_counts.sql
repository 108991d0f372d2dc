SELECT count(*) FILTER (duration_ms <= 0) AS invalid_duration,
       count(*) FILTER (popularity NOT BETWEEN 0 AND 100) AS invalid_popularity,
       count(*) FILTER (danceability NOT BETWEEN 0 AND 1) AS invalid_danceability
FROM staged_tracks
