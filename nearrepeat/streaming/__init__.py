"""Structured Streaming jobs over the incident register and the tip feed."""
