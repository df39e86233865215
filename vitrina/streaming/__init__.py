"""Continuous loading of arriving document rows with Structured Streaming."""
