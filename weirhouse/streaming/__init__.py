"""Structured Streaming jobs. Each is checkpointed and processes batches idempotently."""
