"""Structured Streaming jobs over the popularity messages and client actions."""
