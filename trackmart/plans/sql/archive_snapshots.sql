SELECT strftime(drop_date, '%Y%m%d') AS run_date, count(*) AS row_count
FROM landing_tracks
GROUP BY ALL
