-- One row per checked field of every landing row.
WITH numbered_rows AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM landing_tracks)
SELECT * FROM ${validation.field_verdicts}
