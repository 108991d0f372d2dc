WITH as_text AS (
    SELECT drop_date, COLUMNS(* EXCLUDE (drop_date))::VARCHAR FROM ${plans.loadable_tracks}
),
cells AS (
    SELECT DISTINCT * FROM as_text UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (drop_date, track_id, country))))
),
value_sets AS (
    SELECT later, track_id, country, column_name,
           list(value ORDER BY value) FILTER (drop_date = earlier) AS old_values,
           list(value ORDER BY value) FILTER (drop_date = later) AS new_values
    FROM cells JOIN ${analytics.successive_drops} ON drop_date IN (earlier, later)
    GROUP BY 1, 2, 3, 4
)
SELECT later AS drop_date, track_id, country,
       CASE WHEN count(old_values) = 0 THEN 'added'
            WHEN count(new_values) = 0 THEN 'removed' ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN string_agg(column_name, ',' ORDER BY list_position([
           'track_name', 'artist_name', 'album_name', 'release_date', 'genre', 'duration_ms',
           'popularity', 'danceability', 'energy', 'key', 'loudness', 'mode', 'instrumentalness',
           'tempo', 'stream_count', 'explicit', 'label'], column_name)) END AS changed_columns
FROM value_sets
WHERE old_values IS DISTINCT FROM new_values
GROUP BY 1, 2, 3
