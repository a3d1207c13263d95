"""Readers: stored tables, snapshot CSV folders, HTML pages and JSON payloads."""
