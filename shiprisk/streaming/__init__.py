"""Structured Streaming jobs over the raw order feed: scoring with sinks per
micro-batch, and running aggregates kept in checkpointed state."""
