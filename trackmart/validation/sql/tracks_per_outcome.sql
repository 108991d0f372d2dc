SELECT drop_date, if(error_reason IS NULL, 'valid', 'rejected') AS outcome, count(*) AS row_count,
       count(DISTINCT track_id) AS tracks, count(DISTINCT artist_name) AS artists
FROM ${validation.judged_tracks}
GROUP BY ALL
