"""Streaming queries that update results incrementally as tables grow and resume from checkpoints."""
