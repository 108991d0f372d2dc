SELECT drop_date AS later, lag(drop_date) OVER (ORDER BY drop_date) AS earlier
FROM landing_tracks
GROUP BY drop_date
QUALIFY earlier IS NOT NULL
