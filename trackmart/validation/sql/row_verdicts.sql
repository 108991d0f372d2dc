-- The including statement's `raw_rows`, with readable dates rewritten and an error_reason.
WITH numbered_rows AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM raw_rows),
verdicts AS (
    SELECT row_id, max(iso_date) AS iso_date,
           string_agg(message, '; ' ORDER BY position) AS error_reason
    FROM ${validation.field_verdicts}
    GROUP BY row_id
)
SELECT * EXCLUDE (row_id, iso_date) REPLACE (coalesce(iso_date, release_date) AS release_date)
FROM numbered_rows JOIN verdicts USING (row_id)
