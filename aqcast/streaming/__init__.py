"""Structured Streaming jobs. Each returns its current result after processing available input."""
