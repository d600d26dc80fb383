"""Structured Streaming jobs that keep the panel and the trend curves current."""
