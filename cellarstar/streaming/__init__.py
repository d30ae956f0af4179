"""Structured Streaming versions of the running sales and stock reports."""
