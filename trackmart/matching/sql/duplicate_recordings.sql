WITH listings AS (
    SELECT folded_artist, folded_title, duration_ms, track_id,
           count(*) OVER (PARTITION BY folded_artist, folded_title ORDER BY duration_ms
                          RANGE BETWEEN 2000 PRECEDING AND 1 PRECEDING) = 0 AS starts
    FROM ${matching.folded_tracks}
    WHERE track_id IS NOT NULL AND duration_ms > 0 AND folded_artist <> '' AND folded_title <> ''
),
recordings AS (
    SELECT *, max(duration_ms) FILTER (starts)
              OVER (PARTITION BY folded_artist, folded_title ORDER BY duration_ms) AS min_duration_ms
    FROM listings
)
SELECT folded_artist, folded_title, min_duration_ms, max(duration_ms) AS max_duration_ms,
       count(DISTINCT track_id) AS track_count, min(track_id) AS first_track_id
FROM recordings
GROUP BY ALL
HAVING track_count > 1
