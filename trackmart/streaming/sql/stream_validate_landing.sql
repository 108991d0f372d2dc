SELECT drop_date, error_reason, count(*) AS row_count FROM ${validation.judged_tracks} GROUP BY ALL
