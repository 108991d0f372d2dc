SELECT row_number() OVER chart AS "position", track_id, country, stream_count,
       (sum(coalesce(stream_count, 0)) OVER chart)::BIGINT AS running_streams
FROM staged_tracks
WINDOW chart AS (ORDER BY stream_count DESC NULLS LAST, track_id, country ROWS UNBOUNDED PRECEDING)
