SELECT nullif(COLUMNS(* EXCLUDE (drop_date, error_reason)), ''), drop_date
FROM ${validation.judged_tracks}
WHERE error_reason IS NULL
