"""Structured Streaming jobs over catalog releases as they are delivered."""
