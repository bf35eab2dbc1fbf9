"""Structured Streaming jobs that consume the letter arrivals feed."""
