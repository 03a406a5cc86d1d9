"""Structured Streaming forms of the feed jobs and helpers to run and close streams."""
