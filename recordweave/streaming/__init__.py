"""Structured Streaming jobs that keep keyed tables current as source rows arrive."""
