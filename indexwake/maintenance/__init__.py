"""Incremental updates to stored bars and results as corrections and new periods arrive."""
