"""Structured Streaming jobs that keep the fact tables current as new files arrive."""
