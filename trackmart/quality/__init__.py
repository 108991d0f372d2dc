"""Table-level data quality: the pre-publish quality gate, repairs, audits and profiling."""
