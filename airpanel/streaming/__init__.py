"""Structured Streaming jobs over arriving readings and uploaded CSV lines."""
