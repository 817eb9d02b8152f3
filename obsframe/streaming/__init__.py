"""Structured Streaming jobs that keep stored snapshot and profile tables current."""
