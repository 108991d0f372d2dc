WITH raw_rows AS (
    SELECT *, false AS replayed FROM landing_tracks
    UNION ALL
    SELECT * EXCLUDE (error_reason, ingestion_timestamp),
           make_timestamp(epoch_us(ingestion_timestamp))::DATE, true
    FROM corrected_tracks
)
SELECT drop_date,
       CASE WHEN NOT replayed THEN 'valid'
            WHEN error_reason IS NULL THEN 'recovered' ELSE 'rejected' END AS outcome,
       nullif(COLUMNS(* EXCLUDE (drop_date, replayed)), '')
FROM ${validation.row_verdicts}
WHERE replayed OR error_reason IS NULL
