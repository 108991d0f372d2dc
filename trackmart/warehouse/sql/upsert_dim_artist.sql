WITH incoming AS (
    SELECT DISTINCT artist_name, TIMESTAMPTZ '2026-05-24 02:00:00+00' AS merged_at
    FROM track_changes
    WHERE op <> 'delete' AND artist_name IS NOT NULL
)
SELECT md5(artist_name) AS artist_id, artist_name, coalesce(merged_at, updated_at) AS updated_at,
       CASE WHEN merged_at IS NULL THEN 'kept'
            WHEN stored.artist_id IS NULL THEN 'inserted' ELSE 'replaced' END AS action
FROM ${warehouse.dim_artist} AS stored FULL JOIN incoming USING (artist_name)
