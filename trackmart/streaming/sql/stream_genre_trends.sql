WITH tracks AS (SELECT *, 1 AS edition FROM ${warehouse.merged_tracks})
SELECT * EXCLUDE (edition) FROM ${warehouse.monthly_marts_of_tracks}
