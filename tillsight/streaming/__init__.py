"""Structured Streaming jobs over the purchase landing stream."""
