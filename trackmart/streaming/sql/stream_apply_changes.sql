SELECT * EXCLUDE (change_id, op, changed_at, published_at), change_id, changed_at
FROM ${warehouse.winning_changes}
WHERE op <> 'delete'
