-- The means of the monthly mart, with each label as a mart of one cell.
WITH tracks AS (
    SELECT * REPLACE ('all' AS genre, NULL::DATE AS release_date), label AS edition FROM staged_tracks
)
SELECT edition AS label, avg_popularity, avg_danceability, avg_energy, avg_tempo
FROM ${warehouse.monthly_marts_of_tracks}
