SELECT change_id, track_id, country, artist_name, changed_at,
       stream_count - lag(stream_count) OVER (
           PARTITION BY track_id, country ORDER BY changed_at, change_id) AS plays_gained
FROM (SELECT DISTINCT * FROM track_changes)
WHERE op <> 'delete' AND stream_count IS NOT NULL
