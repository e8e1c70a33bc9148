"""Continuous maintenance of the layers from a stream of landings (Structured Streaming)."""
