SELECT track_id, track_name, artist_name, album_name, release_date, genre, duration_ms,
       (sign(duration_ms) * ((abs(duration_ms::HUGEINT) + 300) // 600) * 0.01)::DECIMAL(22, 2)
           AS duration_min,
       popularity, danceability, energy, "key", loudness, "mode", instrumentalness, tempo,
       stream_count, country, explicit, label,
       date_trunc('month', release_date)::DATE AS release_month,
       year(release_date)::INT AS release_year
FROM staged_tracks
