"""Batch jobs that read and write tables."""

from vitalflow.plans import modeling, refresh, trends

__all__ = ["modeling", "refresh", "trends"]
