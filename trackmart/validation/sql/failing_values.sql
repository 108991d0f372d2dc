-- Every distinct failing value of the landing rows, with the kind of its fault.
SELECT field, raw_value, message, count(*) AS row_count, fault
FROM ${validation.landing_verdicts}
WHERE fault IS NOT NULL
GROUP BY ALL
