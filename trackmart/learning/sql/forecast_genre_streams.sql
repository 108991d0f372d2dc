WITH usable AS (
    SELECT *, max(release_month) OVER () AS latest
    FROM ${warehouse.monthly_genre_trends}
    WHERE release_month IS NOT NULL AND total_streams >= 0
),
points AS (
    SELECT genre, latest, date_diff('month', latest, release_month) AS x,
           ln(1 + total_streams) AS y, pow(0.95, -x) AS w
    FROM usable
    WHERE release_month < latest
),
lines AS (
    SELECT genre, latest, count(*) AS months_fitted, sum(w * x) / sum(w) AS mean_x,
           sum(w * y) / sum(w) AS mean_y,
           (sum(w * x * y) / sum(w) - mean_x * mean_y) / (sum(w * x * x) / sum(w) - mean_x * mean_x)
               AS slope,
           unnest([1, 2, 3]) AS ahead
    FROM points
    GROUP BY genre, latest
    HAVING count(*) >= 24
)
SELECT genre, (latest + to_months(ahead))::DATE AS forecast_month,
       exp(mean_y + slope * (ahead - mean_x)) - 1 AS forecast_streams, months_fitted
FROM lines
