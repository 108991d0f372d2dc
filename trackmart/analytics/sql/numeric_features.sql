SELECT track_id, danceability::DOUBLE AS danceability, energy::DOUBLE AS energy,
       loudness::DOUBLE AS loudness, instrumentalness::DOUBLE AS instrumentalness,
       tempo::DOUBLE AS tempo, popularity::INT AS popularity, "key"::INT AS "key",
       "mode"::INT AS "mode", explicit::INT AS explicit
FROM staged_tracks
