SELECT staged.* FROM ${warehouse.staged_at_build_time} AS staged
ANTI JOIN track_changes AS change
    ON staged.track_id = change.track_id AND staged.country IS NOT DISTINCT FROM change.country
UNION ALL
SELECT * FROM ${warehouse.incoming_tracks}
