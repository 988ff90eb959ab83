"""Structured Streaming jobs that incrementally update the tables built by the batch jobs."""
