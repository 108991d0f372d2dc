WITH tracks AS (SELECT * FROM staged_tracks)
SELECT * FROM ${warehouse.daily_mart_of_tracks}
