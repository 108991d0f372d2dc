SELECT release_month, release_year, count(*) AS row_count
FROM ${warehouse.stg_tracks_typed}
GROUP BY ALL
