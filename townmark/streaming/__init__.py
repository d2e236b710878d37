"""Structured Streaming jobs that consume the listing update feed."""
