WITH chart AS (
    SELECT date_trunc('month', release_date)::DATE AS release_month, artist_name,
           coalesce(sum(stream_count), 0)::BIGINT AS total_streams,
           rank() OVER (PARTITION BY release_month ORDER BY total_streams DESC) AS "rank"
    FROM staged_tracks
    WHERE artist_name IS NOT NULL AND release_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT this.*, previous."rank" AS prev_rank,
       CASE WHEN this.release_month = min(this.release_month) OVER (PARTITION BY this.artist_name)
                THEN 'new'
            WHEN prev_rank IS NULL THEN 'back'
            WHEN this."rank" < prev_rank THEN 'up'
            WHEN this."rank" > prev_rank THEN 'down' ELSE 'same' END AS movement
FROM chart AS this
LEFT JOIN chart AS previous ON previous.artist_name = this.artist_name
    AND previous.release_month + INTERVAL 1 MONTH = this.release_month
