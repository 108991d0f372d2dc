SELECT "month", genre, total_streams, share_pct, mom_growth_pct
FROM ${warehouse.genre_months_with_percentages}
ORDER BY release_month DESC NULLS FIRST, total_streams DESC NULLS FIRST, genre
LIMIT 20
