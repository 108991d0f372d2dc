"""Spark jobs that build a validated star schema, marts and reports from raw music catalog files."""

__version__ = "0.1.0"
