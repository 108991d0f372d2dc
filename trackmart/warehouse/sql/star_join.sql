SELECT stream_id, track_id, track_name, artist.artist_name, album_name, label,
       album.genre AS album_genre, album.release_year AS album_year, country, fact.genre,
       fact.release_date, stream_count, popularity, duration_min
FROM ${warehouse.fact_streams} AS fact
JOIN ${warehouse.dim_artist} AS artist USING (artist_id)
JOIN ${warehouse.dim_album} AS album USING (album_id)
