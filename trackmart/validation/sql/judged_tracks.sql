WITH raw_rows AS (SELECT * FROM landing_tracks)
SELECT * FROM ${validation.row_verdicts}
