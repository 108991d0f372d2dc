WITH listed AS (
    SELECT *, release_date - 1 IS DISTINCT FROM
              lag(release_date) OVER (PARTITION BY artist_name ORDER BY release_date) AS starts
    FROM ${warehouse.daily_top_artists}
    WHERE release_date IS NOT NULL AND rank_by_streams <= 5
),
streaks AS (
    SELECT *, max(release_date) FILTER (starts)
              OVER (PARTITION BY artist_name ORDER BY release_date) AS start_date
    FROM listed
)
SELECT artist_name, start_date, max(release_date) AS end_date, count(*) AS days,
       min(rank_by_streams) AS best_rank, sum(total_streams)::BIGINT AS total_streams
FROM streaks
GROUP BY ALL
