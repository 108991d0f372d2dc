SELECT "month", genre, share_pct FROM ${warehouse.genre_months_with_percentages}
