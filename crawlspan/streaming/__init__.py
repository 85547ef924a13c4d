"""Structured Streaming jobs over arriving link-feed and fetch-result files."""
