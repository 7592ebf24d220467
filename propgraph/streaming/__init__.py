"""Structured Streaming jobs that incrementally update the movie graph's tables and exports."""
