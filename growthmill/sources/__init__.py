"""Readers and writers: input tables, published tables, feed files, CSV and transports."""
