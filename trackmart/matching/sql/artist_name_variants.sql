SELECT artist_name, folded_artist AS folded_name,
       first(artist_name) OVER (PARTITION BY folded_artist ORDER BY count(*) DESC, artist_name)
           AS canonical_name,
       count(*) AS row_count, count(*) OVER (PARTITION BY folded_artist) AS spellings
FROM ${matching.folded_tracks}
WHERE folded_artist <> ''
GROUP BY 1, 2
QUALIFY spellings > 1
