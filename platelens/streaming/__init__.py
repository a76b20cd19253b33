"""Structured Streaming jobs over the photo-request stream."""
