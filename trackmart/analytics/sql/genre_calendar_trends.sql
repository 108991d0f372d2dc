WITH totals AS (
    SELECT genre, date_trunc('month', release_date)::DATE AS release_month, sum(stream_count) AS plays
    FROM staged_tracks
    WHERE genre IS NOT NULL AND release_date IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT genre, unnest(generate_series(min(release_month), (SELECT max(release_month) FROM totals),
                                         INTERVAL 1 MONTH))::DATE AS release_month
    FROM totals
    GROUP BY genre
),
filled AS (
    SELECT genre, release_month, coalesce(plays, 0) AS n
    FROM calendar LEFT JOIN totals USING (genre, release_month)
),
compared AS (
    SELECT *, sum(n) OVER (months ROWS 11 PRECEDING) AS rolling,
           nullif(lag(n, 1) OVER months, 0) AS m, nullif(lag(n, 12) OVER months, 0) AS y
    FROM filled
    WINDOW months AS (PARTITION BY genre ORDER BY release_month)
)
SELECT genre, release_month, n::BIGINT AS total_streams, rolling::BIGINT AS rolling_12m_streams,
       ((20000 * (n - m) + sign(n - m) * abs(m)) // (2 * m) * 0.01)::DECIMAL(27, 2) AS mom_growth_pct,
       ((20000 * (n - y) + sign(n - y) * abs(y)) // (2 * y) * 0.01)::DECIMAL(27, 2) AS yoy_growth_pct
FROM compared
