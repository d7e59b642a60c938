"""Structured Streaming jobs that consume a feed and resume from checkpoints."""
