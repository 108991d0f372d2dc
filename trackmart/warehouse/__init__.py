"""The star schema, marts and reports, with their storage, catalog registration and merge logic."""
