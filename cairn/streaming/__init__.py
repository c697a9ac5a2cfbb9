"""Structured Streaming loads of landing sales lines."""
