SELECT stream_id, artist_id, stream_count, artist_name
FROM ${warehouse.fact_streams} JOIN ${warehouse.dim_artist} USING (artist_id)
