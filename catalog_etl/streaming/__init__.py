"""Structured Streaming jobs over recorded responses as they arrive."""
