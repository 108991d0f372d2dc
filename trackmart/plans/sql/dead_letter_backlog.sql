WITH judged AS MATERIALIZED ${validation.judged_tracks},
latest AS (SELECT * FROM judged WHERE drop_date = (SELECT max(drop_date) FROM judged)),
recoveries AS MATERIALIZED (
    SELECT track_id, drop_date - (SELECT max(drop_date) FROM judged) AS days_after_latest
    FROM ${plans.replay_rejected}
    WHERE outcome = 'recovered'
),
rejections AS (
    SELECT CASE WHEN NOT starts_with(error_reason, 'track_id is null') THEN track_id END AS id,
           count(*) AS rejected_rows, min(drop_date) AS first_rejected,
           max(drop_date) AS last_rejected,
           first(error_reason ORDER BY drop_date DESC, error_reason) AS last_reason
    FROM judged
    WHERE error_reason IS NOT NULL
    GROUP BY id
)
SELECT id AS track_id,
       CASE WHEN id IS NULL THEN 'no_id'
            WHEN NOT EXISTS (FROM latest WHERE latest.track_id = id) THEN 'withdrawn'
            WHEN NOT EXISTS (FROM latest WHERE latest.track_id = id AND error_reason IS NOT NULL)
                THEN 'fixed_at_source'
            WHEN id IN (SELECT track_id FROM recoveries WHERE days_after_latest = 0)
                THEN 'recovered'
            WHEN id IN (SELECT track_id FROM recoveries WHERE days_after_latest < 0)
                THEN 'rejected_again'
            ELSE 'open' END AS status,
       * EXCLUDE (id)
FROM rejections
