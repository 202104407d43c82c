"""Structured Streaming jobs over changeset files and the response log."""
