WITH in_windows AS (
    SELECT to_timestamp((floor(epoch(changed_at) / 21600) - unnest([0, 1, 2, 3])) * 21600)
               AS window_start,
           artist_name, plays_gained AS gain
    FROM ${streaming.stream_play_gains}
    WHERE artist_name IS NOT NULL AND plays_gained IS NOT NULL
)
SELECT window_start, artist_name, sum(gain)::BIGINT AS plays_gained,
       rank() OVER (PARTITION BY window_start ORDER BY plays_gained DESC) AS "rank"
FROM in_windows
GROUP BY 1, 2
QUALIFY "rank" <= 5
