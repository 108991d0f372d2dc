WITH artists AS ${warehouse.dim_artist},
albums AS ${warehouse.dim_album},
facts AS ${warehouse.fact_streams},
tests(table_name, column_name, test_name, failures) AS (VALUES
    ('dim_artist', 'artist_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM artists GROUP BY artist_id HAVING count(artist_id) > 1))),
    ('dim_album', 'album_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM albums GROUP BY album_id HAVING count(album_id) > 1))),
    ('fact_streams', 'stream_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM facts GROUP BY stream_id HAVING count(stream_id) > 1))),
    ('fact_streams', 'track_id', 'not_null', (SELECT count(*) - count(track_id) FROM facts)),
    ('fact_streams', 'artist_id', 'not_null', (SELECT count(*) - count(artist_id) FROM facts)),
    ('fact_streams', 'album_id', 'not_null', (SELECT count(*) - count(album_id) FROM facts)),
    ('fact_streams', 'release_date', 'not_null', (SELECT count(*) - count(release_date) FROM facts)),
    ('fact_streams', 'artist_id', 'relationship',
        (SELECT count(artist_id) FROM facts ANTI JOIN artists USING (artist_id))),
    ('dim_album', 'artist_id', 'relationship',
        (SELECT count(artist_id) FROM albums ANTI JOIN artists USING (artist_id))),
    ('fact_streams', 'album_id', 'relationship',
        (SELECT count(album_id) FROM facts ANTI JOIN albums USING (album_id)))
)
SELECT *, failures = 0 AS passed FROM tests
