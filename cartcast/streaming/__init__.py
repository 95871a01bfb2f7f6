"""Structured Streaming jobs over arriving action exports: the clean-log ingest and the per-user
daily activity table, both exactly once across stops and restarts."""
