SELECT * FROM ${warehouse.dim_artist}
