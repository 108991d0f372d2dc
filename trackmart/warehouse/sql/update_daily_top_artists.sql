WITH tracks AS ${warehouse.merged_tracks},
touched AS (
    SELECT staged.release_date
    FROM staged_tracks AS staged
    SEMI JOIN track_changes AS change
        ON staged.track_id = change.track_id AND staged.country IS NOT DISTINCT FROM change.country
    UNION
    SELECT release_date FROM ${warehouse.incoming_tracks}
)
SELECT *, EXISTS (
    SELECT 1 FROM touched WHERE release_date IS NOT DISTINCT FROM mart.release_date) AS refreshed
FROM ${warehouse.daily_mart_of_tracks} AS mart
