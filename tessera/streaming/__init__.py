"""Structured Streaming jobs that keep tables current and resume from their checkpoints."""
