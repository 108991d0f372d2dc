SELECT release_date, album_name, artist_name, label
FROM ${warehouse.dim_album}
ORDER BY release_date DESC NULLS FIRST, album_name, artist_name
