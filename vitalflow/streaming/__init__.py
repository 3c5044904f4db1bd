"""Structured Streaming jobs."""

from vitalflow.streaming import jobs

__all__ = ["jobs"]
