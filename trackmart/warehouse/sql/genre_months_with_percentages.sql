WITH months AS (
    SELECT *, sum(total_streams) OVER (PARTITION BY release_month) AS whole
    FROM ${warehouse.monthly_genre_trends}
)
SELECT *, strftime(release_month, '%Y-%m') AS "month",
       ((20000 * total_streams::HUGEINT + sign(total_streams) * abs(whole))
           // (2 * nullif(whole, 0)) * 0.01)::DECIMAL(27, 2) AS share_pct
FROM months
