"""DataFrame -> DataFrame transforms of the vitals service."""

from vitalflow.operators import alerts, ingest, models, reports

__all__ = ["alerts", "ingest", "models", "reports"]
