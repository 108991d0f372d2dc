"""Row-level validation rules that accept or reject raw tracks and report rejection reasons."""
