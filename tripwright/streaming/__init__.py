"""Structured Streaming jobs over the queue of dongle messages."""
