"""Structured Streaming jobs over delivery callbacks."""
