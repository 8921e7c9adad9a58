"""Structured Streaming versions of the jobs: sources, sinks, triggers and checkpoints."""
