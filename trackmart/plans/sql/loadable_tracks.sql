-- The valid landing rows, typed, with their drop.
SELECT * REPLACE (
    release_date::DATE AS release_date,
    regexp_extract(duration_ms, '[!-~]+')::BIGINT AS duration_ms,
    regexp_extract(popularity, '[!-~]+')::SMALLINT AS popularity,
    regexp_extract(danceability, '[!-~]+')::DECIMAL(5, 3) AS danceability,
    regexp_extract(energy, '[!-~]+')::DECIMAL(5, 3) AS energy,
    regexp_extract("key", '[!-~]+')::SMALLINT AS "key",
    regexp_extract(loudness, '[!-~]+')::DECIMAL(6, 2) AS loudness,
    regexp_extract("mode", '[!-~]+')::SMALLINT AS "mode",
    regexp_extract(instrumentalness, '[!-~]+')::DECIMAL(7, 4) AS instrumentalness,
    regexp_extract(tempo, '[!-~]+')::DECIMAL(7, 2) AS tempo,
    regexp_extract(stream_count, '[!-~]+')::BIGINT AS stream_count,
    regexp_extract(explicit, '[!-~]+')::BOOLEAN AS explicit)
FROM ${plans.cleansed_tracks}
