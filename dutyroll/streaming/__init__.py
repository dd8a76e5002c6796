"""Structured Streaming runners for the change feeds."""
