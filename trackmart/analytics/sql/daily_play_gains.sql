WITH entries AS MATERIALIZED (
    SELECT drop_date, track_id, country, artist_name, max(stream_count) AS plays
    FROM ${plans.loadable_tracks}
    GROUP BY ALL
)
SELECT later AS drop_date, this.artist_name, count(*) AS entries,
       sum(this.plays - previous.plays)::BIGINT AS plays_gained,
       rank() OVER (PARTITION BY later ORDER BY plays_gained DESC) AS "rank"
FROM ${analytics.successive_drops}
JOIN entries AS this ON this.drop_date = later
JOIN entries AS previous ON previous.drop_date = earlier AND previous.track_id = this.track_id
    AND previous.country IS NOT DISTINCT FROM this.country AND previous.artist_name = this.artist_name
GROUP BY 1, 2
