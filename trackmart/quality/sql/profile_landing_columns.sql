WITH frequencies AS (
    SELECT drop_date, column_name, nullif(raw, '') AS value, count(*) AS n
    FROM landing_tracks UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (drop_date))))
    GROUP BY ALL
)
SELECT drop_date, column_name, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS missing_rows,
       coalesce(sum(n) FILTER (regexp_matches(value, '^[\t-\r\x85\pZ]|[\t-\r\x85\pZ]$')), 0)::BIGINT
           AS padded_rows,
       count(value) AS distinct_values, max(length(value))::INT AS max_length,
       first(value ORDER BY value IS NULL, n DESC, value) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows
FROM frequencies
GROUP BY ALL
