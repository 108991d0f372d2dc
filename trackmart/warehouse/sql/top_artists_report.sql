SELECT release_date, rank_by_streams AS "rank", artist_name, total_streams, track_count, country_reach
FROM ${warehouse.daily_top_artists}
WHERE rank_by_streams <= 5
ORDER BY release_date DESC NULLS FIRST, rank_by_streams, artist_name
LIMIT 25
