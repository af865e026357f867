"""Profiles of repos and contributors, computed from the event archive."""
