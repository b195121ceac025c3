"""Structured Streaming jobs that keep tables current as responses and requests arrive."""
