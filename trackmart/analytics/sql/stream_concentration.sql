WITH totals AS (
    SELECT genre, artist_name, sum(stream_count) AS plays
    FROM staged_tracks
    WHERE genre IS NOT NULL AND artist_name IS NOT NULL AND stream_count > 0
    GROUP BY ALL
),
chart AS (
    SELECT *, row_number() OVER places AS place, sum(plays) OVER places - plays AS plays_above,
           count(*) OVER (PARTITION BY genre) AS n, sum(plays) OVER (PARTITION BY genre) AS total
    FROM totals
    WINDOW places AS (PARTITION BY genre ORDER BY plays DESC, artist_name)
)
SELECT genre, n AS artists, total::BIGINT AS total_streams,
       sum(plays) FILTER (place <= ceil(n / 100)) / total AS top_1pct_share,
       count(*) FILTER (2 * plays_above < total) AS artists_for_half,
       sum(plays_above - (place - 1) * plays) / (n * total) AS gini
FROM chart
GROUP BY genre, n, total
