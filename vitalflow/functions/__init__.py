"""Column expressions shared by batch and streaming jobs."""

from vitalflow.functions import codec, json, numbers, text, time

__all__ = ["codec", "json", "numbers", "text", "time"]
