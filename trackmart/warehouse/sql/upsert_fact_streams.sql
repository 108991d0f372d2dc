WITH tracks AS ${warehouse.merged_tracks}
SELECT * FROM ${warehouse.facts_of_tracks}
