"""Structured Streaming jobs. Each stores its checkpoint and output tables in one directory."""
