"""Streaming jobs that incrementally update tables from incoming ads and attribution rows."""
