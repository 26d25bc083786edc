"""Readers and writers: archive tables, delimited extracts, boundary features and packed grid files."""
