"""Readers for the observation store and for station and rule text files."""

from obsframe.sources.store import Sources

__all__ = ["Sources"]
