WITH tracks AS (SELECT *, drop_date AS edition FROM ${plans.loadable_tracks})
SELECT edition AS drop_date, * EXCLUDE (edition) FROM ${warehouse.monthly_marts_of_tracks}
