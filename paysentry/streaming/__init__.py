"""Structured Streaming jobs: the scorer, the loaders, live reports and stream monitors."""
