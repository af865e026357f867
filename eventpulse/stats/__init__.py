"""Windowed counts, the stats store, and its maintenance jobs."""
