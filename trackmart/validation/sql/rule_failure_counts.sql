WITH verdicts AS (
    SELECT *, count(fault) OVER (PARTITION BY row_id) AS faults FROM ${validation.landing_verdicts}
)
SELECT drop_date, field, count(fault) AS failed_rows,
       count(fault) FILTER (faults = 1) AS only_failure_rows, count(fault) / count(*) AS failed_share
FROM verdicts
GROUP BY ALL
