SELECT ingestion_timestamp, error_reason, count(*) AS row_count
FROM ${plans.dead_letter_tracks}
GROUP BY ALL
