"""Structured Streaming jobs that keep the star current as source files land."""
