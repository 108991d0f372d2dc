SELECT track_id, country, album_name, artist_name, album_id, album.label
FROM staged_tracks LEFT JOIN ${warehouse.dim_album} AS album USING (album_name, artist_name)
