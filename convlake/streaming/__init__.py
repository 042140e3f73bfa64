"""Structured Streaming jobs over growing tables, with checkpointed progress and idempotent sinks."""
