SELECT drop_date, raw_value AS raw_date, iso_date, message, count(*) AS row_count
FROM ${validation.landing_verdicts}
WHERE field = 'release_date'
GROUP BY ALL
