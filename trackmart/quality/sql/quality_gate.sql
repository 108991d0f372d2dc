WITH repeated_keys AS (SELECT 1 FROM staged_tracks GROUP BY track_id HAVING count(*) > 1)
SELECT * FROM ${quality.gate_results}
