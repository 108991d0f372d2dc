WITH pairs AS (SELECT DISTINCT genre, track_id FROM staged_tracks WHERE track_id IS NOT NULL)
SELECT genre, track_id, md5('audit-' || track_id) AS draw,
       greatest(count(*) OVER (PARTITION BY genre) / 20, 1) AS weight
FROM pairs
QUALIFY row_number() OVER (PARTITION BY genre ORDER BY draw, track_id) <= 20
