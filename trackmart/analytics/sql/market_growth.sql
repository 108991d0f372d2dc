SELECT *, lag(total_streams) OVER (PARTITION BY country ORDER BY release_year) AS prev_year_streams,
       ((20000 * (total_streams::HUGEINT - prev_year_streams)
           + sign(total_streams - prev_year_streams) * abs(prev_year_streams))
           // (2 * nullif(prev_year_streams, 0)) * 0.01)::DECIMAL(27, 2) AS growth_pct
FROM ${analytics.plays_per_market_and_year}
WHERE release_year IS NOT NULL
