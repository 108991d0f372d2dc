SELECT drop_date, count(*) AS total_rows, count(*) - count(error_reason) AS valid_rows,
       count(error_reason) AS rejected_rows
FROM ${validation.judged_tracks}
GROUP BY drop_date
