SELECT * EXCLUDE (fault) FROM ${validation.failing_values} WHERE fault = 'blank'
