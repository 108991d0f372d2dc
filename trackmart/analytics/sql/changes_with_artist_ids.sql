SELECT change_id, op, artist_name, artist_id
FROM track_changes LEFT JOIN ${warehouse.dim_artist} USING (artist_name)
