-- A skipped row is never later than the stored ones, so the cut-off is that of all earlier drops.
WITH loadable AS MATERIALIZED ${plans.loadable_tracks},
tracks AS (
    SELECT *, to_timestamp(epoch(drop_date) + 7200) AS run_time
    FROM loadable AS this
    WHERE coalesce(release_date > (
        SELECT max(release_date) FROM loadable WHERE drop_date < this.drop_date), true)
)
SELECT * FROM ${warehouse.facts_of_tracks}
