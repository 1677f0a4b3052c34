"""Structured Streaming versions of the batch jobs. They resume from their checkpoints on restart."""
