WITH tracks AS (SELECT *, 1 AS edition FROM staged_tracks)
SELECT * EXCLUDE (edition) FROM ${warehouse.monthly_marts_of_tracks}
