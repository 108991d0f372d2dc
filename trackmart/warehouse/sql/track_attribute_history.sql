WITH counted AS (
    SELECT * FROM track_changes
    QUALIFY 1 = row_number() OVER (PARTITION BY track_id, country, changed_at ORDER BY change_id DESC)
),
events AS (
    SELECT * FROM counted
    WINDOW feed AS (PARTITION BY track_id, country ORDER BY changed_at)
    QUALIFY op = 'delete' OR lag(op, 1, 'delete') OVER feed = 'delete'
        OR artist_name IS DISTINCT FROM lag(artist_name) OVER feed
        OR album_name IS DISTINCT FROM lag(album_name) OVER feed
        OR genre IS DISTINCT FROM lag(genre) OVER feed
        OR label IS DISTINCT FROM lag(label) OVER feed
),
periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY track_id, country ORDER BY changed_at) AS valid_to
    FROM events
)
SELECT track_id, country, artist_name, album_name, genre, label, changed_at AS valid_from, valid_to
FROM periods
WHERE op <> 'delete'
