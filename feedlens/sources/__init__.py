"""Readers of the stored tables, stream sources and the corpus CSV format."""
