SELECT country, count(DISTINCT track_id) AS tracks, count(DISTINCT artist_name) AS artists,
       count(DISTINCT label) AS labels
FROM staged_tracks
GROUP BY ALL
