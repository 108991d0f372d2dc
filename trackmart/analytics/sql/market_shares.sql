SELECT *, total_streams / nullif(sum(total_streams) OVER (PARTITION BY release_year), 0) AS share
FROM ${analytics.plays_per_market_and_year}
