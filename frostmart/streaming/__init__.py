"""Structured Streaming jobs for landed sales files."""
