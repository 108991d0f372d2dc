WITH incoming AS (
    WITH tracks AS ${warehouse.incoming_tracks}
    SELECT * FROM ${warehouse.albums_of_tracks}
)
SELECT * FROM ${warehouse.dim_album} WHERE album_id NOT IN (SELECT album_id FROM incoming)
UNION ALL
SELECT * FROM incoming
