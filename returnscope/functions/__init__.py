"""Row-level column expressions that depend only on values in a single row."""
