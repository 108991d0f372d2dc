WITH changes AS (
    SELECT change_id, track_id, country, changed_at,
           epoch_us(published_at) - epoch_us(changed_at) AS delay, count(*) AS deliveries
    FROM track_changes
    GROUP BY ALL
),
marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM changes
        WHERE track_id = this.track_id AND country IS NOT DISTINCT FROM this.country
          AND change_id < this.change_id AND changed_at > this.changed_at) AS overtaken
    FROM changes AS this
)
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_date, count(*) AS changes,
       sum(deliveries - 1)::BIGINT AS repeats, count(*) FILTER (delay > 600e6) AS late_changes,
       count(*) FILTER (overtaken) AS out_of_order, max(delay) / 1e6 AS max_delay_seconds
FROM marked
GROUP BY ALL
