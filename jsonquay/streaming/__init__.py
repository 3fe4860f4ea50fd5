"""Structured Streaming jobs that track their progress in a checkpoint folder."""
