"""Retry-safe sinks: updatable tables and delivery to the trips service."""
