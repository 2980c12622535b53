"""Structured Streaming jobs that resume from checkpoints in their target folder on restart."""
