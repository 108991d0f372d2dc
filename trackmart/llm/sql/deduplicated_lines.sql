WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS number, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM lines
    WHERE content <> ''
), windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER own AS last_line,
        [content, lead(content, 1) OVER own, lead(content, 2) OVER own] AS contents
    FROM filled
    WINDOW own AS (PARTITION BY doc_id ORDER BY number)
    QUALIFY last_line IS NOT NULL
), later AS (
    SELECT * FROM windows
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number, true AS cut
    FROM later
), marked AS (
    SELECT *, cut AND lag(cut) OVER (PARTITION BY doc_id ORDER BY number) IS NULL AS opens_span
    FROM lines LEFT JOIN covered USING (doc_id, number)
)
SELECT doc_id,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (cut IS NULL), '')
    END AS text,
    count(cut)::INTEGER AS removed_lines,
    (count(*) FILTER (opens_span))::INTEGER AS n_spans
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
