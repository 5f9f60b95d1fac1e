"""Structured Streaming jobs that keep insight tables current."""
