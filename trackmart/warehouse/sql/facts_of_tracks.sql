-- The fact rows of the including statement's `tracks`, which carry a run_time.
SELECT md5(coalesce(track_id, '_dbt_utils_surrogate_key_null_') || '-'
           || coalesce(country, '_dbt_utils_surrogate_key_null_')) AS stream_id,
       track_id, md5(artist_name) AS artist_id, md5(album_name || '-' || artist_name) AS album_id,
       track_name, country, genre, explicit, danceability, energy, "key", loudness, "mode",
       instrumentalness, tempo, duration_ms,
       (sign(duration_ms) * ((abs(duration_ms::HUGEINT) + 300) // 600) * 0.01)::DECIMAL(22, 2)
           AS duration_min,
       popularity, stream_count, release_date,
       date_trunc('month', release_date)::DATE AS release_month,
       year(release_date)::INT AS release_year, run_time AS loaded_at
FROM tracks
