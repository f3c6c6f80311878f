"""Incremental reports over a stream of answer rows (Structured Streaming)."""

__all__ = [
           ]
