SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS window_start, count(*) AS changes,
       count(*) FILTER (op = 'delete') AS deletes,
       count(*) FILTER (op <> 'delete' AND duration_ms <= 0) AS invalid_duration,
       count(*) FILTER (op <> 'delete' AND popularity NOT BETWEEN 0 AND 100) AS invalid_popularity,
       count(*) FILTER (op <> 'delete' AND danceability NOT BETWEEN 0 AND 1) AS invalid_danceability,
       invalid_duration + invalid_popularity + invalid_danceability = 0 AS passed
FROM (SELECT DISTINCT * FROM track_changes)
GROUP BY 1
