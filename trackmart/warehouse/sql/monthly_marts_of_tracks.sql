-- One monthly mart per `edition` of the including statement's `tracks`.
-- Ratios are rounded in whole numbers: (2n + sign(n) * d) // 2d for a positive d.
WITH cells AS (
    SELECT edition, date_trunc('month', release_date)::DATE AS release_month, genre,
           sum(stream_count) AS plays,
           sum(popularity) * 100 AS p, nullif(count(popularity), 0) AS pn,
           (sum(danceability) * 1000)::HUGEINT AS d, nullif(count(danceability), 0) AS dn,
           (sum(energy) * 1000)::HUGEINT AS e, nullif(count(energy), 0) AS en,
           (sum(tempo) * 100)::HUGEINT AS t, nullif(count(tempo), 0) AS tn,
           count(DISTINCT track_id) AS unique_tracks, count(DISTINCT artist_name) AS unique_artists,
           count(DISTINCT country) AS market_reach
    FROM tracks
    WHERE genre IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, sum(plays) OVER (PARTITION BY edition, release_month) AS month_plays,
           lag(plays) OVER (PARTITION BY edition, genre ORDER BY release_month) AS base
    FROM cells
)
SELECT edition, release_month, year(release_month)::INT AS release_year, genre,
       plays::BIGINT AS total_streams,
       try_cast((2 * p + sign(p) * pn) // (2 * pn) * 0.01 AS DECIMAL(5, 2)) AS avg_popularity,
       try_cast((2 * d + sign(d) * dn) // (2 * dn) * 0.001 AS DECIMAL(5, 3)) AS avg_danceability,
       try_cast((2 * e + sign(e) * en) // (2 * en) * 0.001 AS DECIMAL(5, 3)) AS avg_energy,
       try_cast((2 * t + sign(t) * tn) // (2 * tn) * 0.01 AS DECIMAL(7, 2)) AS avg_tempo,
       unique_tracks, unique_artists, market_reach,
       plays / nullif(month_plays, 0) AS genre_share_pct, base::BIGINT AS prev_month_streams,
       ((20000 * (plays - base) + sign(plays - base) * abs(base)) // (2 * nullif(base, 0))
           * 0.01)::DECIMAL(27, 2) AS mom_growth_pct
FROM compared
