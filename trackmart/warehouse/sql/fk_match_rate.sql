SELECT count(*) AS fact_rows, count(artist_name) AS matched_artist,
       ((20000 * matched_artist + fact_rows) // nullif(2 * fact_rows, 0) * 0.01)::DECIMAL(5, 2)
           AS match_pct
FROM staged_tracks
