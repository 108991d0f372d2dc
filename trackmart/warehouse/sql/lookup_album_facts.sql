WITH facts AS MATERIALIZED ${warehouse.fact_streams}
SELECT * FROM facts
WHERE album_id IN (
    SELECT album_id FROM facts WHERE album_id IS NOT NULL
    GROUP BY album_id ORDER BY coalesce(sum(stream_count), 0) DESC, album_id LIMIT 10
)
