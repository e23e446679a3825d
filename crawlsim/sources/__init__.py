"""Readers: crawl tables, archive listings and rebuilt archive text."""
