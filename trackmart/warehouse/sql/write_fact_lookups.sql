SELECT * FROM ${warehouse.fact_streams}
