-- Two names are one edit apart if they share all text before and after one place.
WITH names AS (
    SELECT folded_artist AS name, count(*) AS n
    FROM ${matching.folded_tracks}
    WHERE folded_artist <> ''
    GROUP BY ALL
),
places AS (SELECT *, unnest(generate_series(0, length(name))) AS place FROM names),
surroundings AS (
    SELECT name, n, left(name, place) AS head,
           unnest([substr(name, place + 1), substr(name, place + 2)]) AS tail
    FROM places
)
SELECT DISTINCT a.name AS name_a, b.name AS name_b, a.n AS rows_a, b.n AS rows_b
FROM surroundings AS a JOIN surroundings AS b USING (head, tail)
WHERE a.name < b.name
