"""Readers: feed tables, text files, file streams and generated sequences."""

from tidemark.sources.feeds import FEED_SCHEMAS, feed_path, read_feed, read_feed_stream
from tidemark.sources.text import read_text_lines, read_text_stream, sequence

__all__ = [
    "FEED_SCHEMAS",
    "feed_path",
    "read_feed",
    "read_feed_stream",
    "read_text_lines",
    "read_text_stream",
    "sequence",
]
