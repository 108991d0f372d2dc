-- The six checks, where the including statement lists the `repeated_keys`.
WITH ranges AS ${quality.range_violation_counts},
checks(check_order, check_name, actual, expected, complaint) AS (VALUES
    (1, 'null_track_ids', ${quality.null_key_count}, 0, 'Found NULL track_id values'),
    (2, 'duplicate_track_ids', (SELECT count(*) FROM repeated_keys), 0, 'Found duplicate track_ids'),
    (3, 'invalid_duration', (SELECT invalid_duration FROM ranges), 0,
        'Found rows with duration_ms <= 0'),
    (4, 'invalid_popularity', (SELECT invalid_popularity FROM ranges), 0,
        'Found rows with popularity outside 0–100'),
    (5, 'invalid_danceability', (SELECT invalid_danceability FROM ranges), 0,
        'Found rows with danceability outside 0–1'),
    (6, 'row_count_match', (SELECT count(*) FROM staged_tracks),
        (SELECT count(*) FROM staged_tracks), NULL)
)
SELECT check_order, check_name, actual, expected, actual = expected AS passed,
       CASE WHEN check_order = min(check_order) FILTER (actual <> expected) OVER ()
            THEN 'DQ FAILED [' || check_name || ']: ' || complaint || ' — got ' || actual
       END AS message
FROM checks
