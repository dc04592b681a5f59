"""Structured Streaming jobs that keep the mart current from order streams."""
