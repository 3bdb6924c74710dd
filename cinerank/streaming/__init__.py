"""Structured Streaming jobs over the server's rating log."""
