"""Structured Streaming jobs over the clickstream and the exposure log."""
