"""Batch jobs that chain operators and publish the results to a warehouse."""
