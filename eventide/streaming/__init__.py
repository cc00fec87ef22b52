"""Structured Streaming runners: file and topic streams, windows, keyed state, sinks."""
