SELECT * FROM (VALUES
    ('stg_tracks', (SELECT count(*) FROM staged_tracks)),
    ('dim_artist', (SELECT count(*) FROM ${warehouse.dim_artist})),
    ('dim_album', (SELECT count(*) FROM ${warehouse.dim_album})),
    ('fact_streams', (SELECT count(*) FROM ${warehouse.fact_streams})),
    ('daily_top_artists', (SELECT count(*) FROM ${warehouse.daily_top_artists})),
    ('monthly_genre_trends', (SELECT count(*) FROM ${warehouse.monthly_genre_trends}))
) AS layers(table_name, "rows")
