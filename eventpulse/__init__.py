"""Spark analytics for the public activity feed of a code-hosting site."""
