SELECT DISTINCT change_id, changed_at,
       md5(track_id || '-' || coalesce(country, '_dbt_utils_surrogate_key_null_')) AS stream_id,
       track_id, country, artist.artist_id, album_id, album.label AS album_label, stream_count
FROM track_changes
LEFT JOIN ${warehouse.dim_artist} AS artist USING (artist_name)
LEFT JOIN ${warehouse.dim_album} AS album USING (album_name, artist_name)
WHERE op <> 'delete'
