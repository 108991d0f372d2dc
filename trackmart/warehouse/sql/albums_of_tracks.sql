-- The album dimension of the including statement's `tracks`, which carry a run_time.
SELECT md5(album_name || '-' || coalesce(artist_name, '_dbt_utils_surrogate_key_null_')) AS album_id,
       md5(coalesce(artist_name, '_dbt_utils_surrogate_key_null_')) AS artist_id,
       album_name, artist_name, label, genre, release_date,
       year(release_date)::INT AS release_year, run_time AS updated_at
FROM tracks
WHERE album_name IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY album_name, artist_name ORDER BY release_date, track_id, label, genre)
