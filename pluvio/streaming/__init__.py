"""Structured Streaming jobs (``jobs``) and their exactly-once state (``state``)."""
