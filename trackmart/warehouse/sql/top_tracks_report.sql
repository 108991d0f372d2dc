SELECT stream_id, artist_name, album_name, album_genre AS genre, album_year AS release_year,
       country, stream_count, popularity, duration_min
FROM ${warehouse.star_join}
ORDER BY stream_count DESC NULLS FIRST, 1, 2, 3, 4, 5, 6, 8, 9
LIMIT 10
