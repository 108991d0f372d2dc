WITH tracks AS ${warehouse.staged_at_build_time}
SELECT * FROM ${warehouse.albums_of_tracks}
