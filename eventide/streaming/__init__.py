"""Restartable Structured Streaming jobs built on the operators and sinks."""
