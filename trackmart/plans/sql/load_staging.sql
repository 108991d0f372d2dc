SELECT * EXCLUDE (drop_date), to_timestamp(epoch(drop_date) + 7200) AS _loaded_at
FROM ${plans.loadable_tracks}
