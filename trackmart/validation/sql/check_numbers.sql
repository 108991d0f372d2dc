SELECT * EXCLUDE (fault) FROM ${validation.failing_values}
WHERE fault IN ('no number', 'out of bounds', 'unfit')
