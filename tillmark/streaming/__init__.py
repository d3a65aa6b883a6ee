"""Structured Streaming jobs that incrementally update tables as invoice lines and files arrive."""
