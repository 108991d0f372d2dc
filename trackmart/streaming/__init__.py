"""Structured Streaming jobs that update tables from incoming drops and the change feed."""
