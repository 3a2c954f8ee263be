"""Structured Streaming jobs that keep reports current as entries arrive."""
