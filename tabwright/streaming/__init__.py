"""Streaming jobs that update their results incrementally as data arrives."""
