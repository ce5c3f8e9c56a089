"""Structured Streaming jobs that incrementally update matrices and products."""
