SELECT * FROM track_changes
QUALIFY 1 = row_number() OVER (
    PARTITION BY track_id, country ORDER BY changed_at DESC, change_id DESC)
