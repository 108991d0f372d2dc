WITH versions AS (SELECT * EXCLUDE (_loaded_at), count(*) AS copies FROM staged_tracks GROUP BY ALL)
SELECT track_id, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
       count(DISTINCT [country]) AS countries,
       CASE WHEN distinct_rows = 1 THEN 'copies'
            WHEN distinct_rows = countries THEN 'markets' ELSE 'conflict' END AS kind
FROM versions
GROUP BY track_id
HAVING row_count > 1
