SELECT track_id, country, popularity, stream_count,
       quantile_disc(stream_count, 0.5) OVER (PARTITION BY popularity) AS median_streams,
       stream_count / median_streams AS ratio
FROM staged_tracks
WHERE popularity BETWEEN 0 AND 100 AND stream_count > 0
QUALIFY stream_count > 100 * median_streams::HUGEINT
