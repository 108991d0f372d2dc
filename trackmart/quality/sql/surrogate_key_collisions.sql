WITH pairs(key_name, key_value, first_part, second_part) AS (
    SELECT 'album_id', album_id, album_name, artist_name FROM ${warehouse.dim_album}
    UNION
    SELECT 'stream_id', stream_id, track_id, country FROM ${warehouse.fact_streams}
)
SELECT *, count(*) OVER (PARTITION BY key_name, key_value) AS pair_count
FROM pairs
QUALIFY pair_count > 1
