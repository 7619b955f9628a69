"""Structured Streaming forms of the jobs, their sinks and checkpointed runs."""
