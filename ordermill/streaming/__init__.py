"""Structured Streaming jobs that incrementally update the batch job's outputs."""
