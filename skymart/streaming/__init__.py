"""Structured Streaming jobs over flight deliveries as they arrive."""
