"""Readers and writers: stored tables, raw loader files and the versioned store."""
