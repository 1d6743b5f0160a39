"""Structured Streaming queries that incrementally update tables as files arrive."""
