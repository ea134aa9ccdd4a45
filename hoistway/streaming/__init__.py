"""Structured Streaming services that update stored tables as new data arrives."""
