WITH RECURSIVE credits AS (
    SELECT DISTINCT artist_name, track_id, nullif(folded_artist, '') AS folded_artist
    FROM ${matching.folded_tracks}
    WHERE artist_name IS NOT NULL
),
names AS (SELECT DISTINCT artist_name, folded_artist FROM credits),
links(one, other) AS (
    SELECT a.artist_name, b.artist_name FROM credits AS a JOIN credits AS b USING (track_id)
    UNION
    SELECT a.artist_name, b.artist_name FROM names AS a JOIN names AS b USING (folded_artist)
),
reachable(artist_name, reached) AS (
    SELECT artist_name, artist_name FROM names
    UNION
    SELECT artist_name, other FROM reachable JOIN links ON one = reached
)
SELECT artist_name, min(reached) AS group_name, count(*) AS group_size FROM reachable GROUP BY ALL
