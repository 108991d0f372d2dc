"""End-to-end pipelines that load source deliveries into the warehouse."""
