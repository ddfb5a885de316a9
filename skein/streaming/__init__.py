"""Structured Streaming versions of the jobs: the same operators, run per micro-batch with checkpoints."""
