"""Distributed algorithms that keep tasks balanced under key skew."""
