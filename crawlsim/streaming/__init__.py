"""Structured Streaming loads: WARC/WET collections, counts and page titles."""
