"""Readers for the stored tables and for JSON dongle messages."""
