WITH features AS (
    SELECT genre, popularity, danceability::DOUBLE AS danceability, energy::DOUBLE AS energy,
           loudness::DOUBLE AS loudness, instrumentalness::DOUBLE AS instrumentalness,
           tempo::DOUBLE AS tempo
    FROM staged_tracks
    WHERE genre IS NOT NULL
)
SELECT genre, feature, count(*) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev,
       quantile_disc(value, 0.25) AS p25, quantile_disc(value, 0.5) AS median,
       quantile_disc(value, 0.75) AS p75, nullif(corr(value, popularity), 'NaN') AS popularity_corr
FROM features UNPIVOT (value FOR feature IN (danceability, energy, loudness, instrumentalness, tempo))
GROUP BY ALL
