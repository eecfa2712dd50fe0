"""Structured Streaming jobs that incrementally update the auction and sales tables."""
