"""Table and topic sinks that avoid duplicates and data loss when a write is retried or interrupted."""
