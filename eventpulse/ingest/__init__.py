"""Ingest raw API polls into queue messages and decode those messages into events."""
