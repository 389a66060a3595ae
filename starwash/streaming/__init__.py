"""Structured Streaming versions of the fact-cleaning jobs."""
