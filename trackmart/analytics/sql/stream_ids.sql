SELECT DISTINCT track_id, country, stream_id FROM ${warehouse.fact_streams}
