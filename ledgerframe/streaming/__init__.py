"""Structured Streaming jobs: monthly deliveries picked up as they land."""
