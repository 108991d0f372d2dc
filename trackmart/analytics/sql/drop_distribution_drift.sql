WITH as_text AS (
    SELECT drop_date, genre, country, label, popularity::VARCHAR AS popularity
    FROM ${plans.loadable_tracks}
),
cells AS (
    SELECT * FROM as_text
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (genre, country, label, popularity))
),
counts AS (
    SELECT later, column_name, value,
           count(*) FILTER (drop_date = earlier) AS old_rows,
           count(*) FILTER (drop_date = later) AS new_rows,
           sum(old_rows) OVER (PARTITION BY later, column_name) AS old_total,
           sum(new_rows) OVER (PARTITION BY later, column_name) AS new_total
    FROM cells JOIN ${analytics.successive_drops} ON drop_date IN (earlier, later)
    GROUP BY 1, 2, 3
)
SELECT later AS drop_date, column_name,
       sum(abs(new_rows / new_total - old_rows / old_total)) / 2 AS distance,
       count(*) FILTER (old_rows = 0) AS new_values, count(*) FILTER (new_rows = 0) AS lost_values
FROM counts
WHERE old_total > 0 AND new_total > 0
GROUP BY 1, 2
