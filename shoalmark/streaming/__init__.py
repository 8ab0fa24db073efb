"""Structured Streaming jobs that incrementally update summaries as files arrive."""
