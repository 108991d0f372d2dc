SELECT * EXCLUDE (fault) FROM ${validation.failing_values}
WHERE fault = 'out of bounds' AND field IN ('duration_ms', 'tempo', 'stream_count')
