"""Structured Streaming jobs: the archive merge and the weekly area statistics kept up to date."""
