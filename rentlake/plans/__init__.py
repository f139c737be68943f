"""End-to-end jobs that maintain persisted tables. Every job is safe to rerun."""
