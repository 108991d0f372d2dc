SELECT nullif(COLUMNS(* EXCLUDE (drop_date)), ''),
       to_timestamp(epoch(drop_date) + 7200) AS ingestion_timestamp, drop_date
FROM ${validation.judged_tracks}
WHERE error_reason IS NOT NULL
