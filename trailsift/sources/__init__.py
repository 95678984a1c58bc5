"""Readers for stored documents, JSON-lines dumps, saved result pages and snapshots."""
