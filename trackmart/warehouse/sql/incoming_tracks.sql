SELECT * EXCLUDE (change_id, op, changed_at, published_at),
       TIMESTAMPTZ '2026-05-24 02:00:00+00' AS run_time
FROM ${warehouse.winning_changes}
WHERE op <> 'delete'
