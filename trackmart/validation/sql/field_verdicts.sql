-- One row per checked field of `numbered_rows`, which the including statement defines.
WITH rules(position, field, low, high, complaint, column_type) AS (VALUES
    (1, 'track_id', NULL, NULL, NULL, NULL),
    (2, 'track_name', NULL, NULL, NULL, NULL),
    (3, 'artist_name', NULL, NULL, NULL, NULL),
    (4, 'release_date', NULL, NULL, NULL, NULL),
    (5, 'duration_ms', 0, NULL, 'must be > 0', 'bigint'),
    (6, 'popularity', 0, 100, 'out of range (0-100)', 'smallint'),
    (7, 'danceability', 0, 1, 'out of range (0-1)', 'decimal(5,3)'),
    (8, 'energy', 0, 1, 'out of range (0-1)', 'decimal(5,3)'),
    (9, 'instrumentalness', 0, 1, 'out of range (0-1)', 'decimal(7,4)'),
    (10, 'loudness', -60, 0, 'out of range (-60 to 0 dBFS)', 'decimal(6,2)'),
    (11, 'tempo', 0, NULL, 'must be > 0', 'decimal(7,2)'),
    (12, 'key', 0, 11, 'must be 0-11', 'smallint'),
    (13, 'mode', 0, 1, 'must be 0 or 1', 'smallint'),
    (14, 'stream_count', 0, NULL, 'must be >= 0', 'bigint'),
    (15, 'explicit', NULL, NULL, NULL, NULL)
),
texts AS (
    SELECT row_id, drop_date, field,
           regexp_replace(coalesce(value, ''),
               '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS raw_value
    FROM numbered_rows UNPIVOT INCLUDE NULLS (value FOR field IN (
        track_id, track_name, artist_name, release_date, duration_ms, popularity, danceability,
        energy, instrumentalness, loudness, tempo, "key", "mode", stream_count, explicit))
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(raw_value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(try_cast(raw_value AS DOUBLE))
                THEN try_cast(raw_value AS DOUBLE) END AS number,
           CASE WHEN field <> 'release_date' OR contains(raw_value, '0000') THEN NULL
                WHEN regexp_full_match(raw_value, '\d{4}[-/]\d\d?[-/]\d\d?')
                THEN try_strptime(raw_value, ['%Y-%m-%d', '%Y/%m/%d'])
                WHEN regexp_full_match(raw_value, '\d\d?[-/]\d\d?[-/]\d{4}')
                THEN try_strptime(raw_value, ['%d/%m/%Y', '%m/%d/%Y', '%d-%m-%Y'])
           END::DATE AS day
    FROM texts JOIN rules USING (field)
),
classified AS (
    SELECT *,
           CASE WHEN position <= 3 THEN CASE WHEN raw_value = '' THEN 'blank' END
                WHEN field = 'explicit' THEN
                    CASE WHEN raw_value NOT IN ('0', '1', 'true', 'false', 'True', 'False')
                         THEN 'unknown flag' END
                WHEN field = 'release_date' THEN
                    CASE WHEN day IS NULL THEN 'no date'
                         WHEN day > drop_date THEN 'future'
                         WHEN year(day) < 1900 THEN 'ancient' END
                WHEN number IS NULL THEN 'no number'
                WHEN CASE WHEN field IN ('key', 'mode') THEN trunc(number) NOT BETWEEN low AND high
                          WHEN complaint = 'must be > 0' THEN number <= 0
                          ELSE number < low OR number > high END THEN 'out of bounds'
                WHEN column_type LIKE '%int' AND (NOT regexp_full_match(raw_value, '[+-]?\d+')
                     OR try_cast(raw_value AS BIGINT) IS NULL) THEN 'unfit'
                WHEN field = 'tempo' AND try_cast(raw_value AS DECIMAL(7, 2)) IS NULL THEN 'unfit'
           END AS fault
    FROM parsed
)
SELECT row_id, drop_date, position, field, raw_value, day::VARCHAR AS iso_date, fault,
       field || ' ' || CASE fault
           WHEN 'blank' THEN 'is null or empty'
           WHEN 'unknown flag' THEN 'must be 0 or 1: ' || raw_value
           WHEN 'no date' THEN 'unrecognized format: ' || raw_value
           WHEN 'future' THEN 'is in the future: ' || raw_value
           WHEN 'ancient' THEN 'unrealistic: ' || raw_value
           WHEN 'no number' THEN 'is not numeric'
           WHEN 'out of bounds' THEN complaint || ': ' || number::VARCHAR
           WHEN 'unfit' THEN 'does not fit ' || column_type
       END AS message
FROM classified
