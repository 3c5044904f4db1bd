"""Spark-native processing of patient vital-sign readings.

Readings arrive as JSON messages. The library lands them in a bronze table,
scores them with a fixed rule to raise alerts, refines bronze into silver and
gold tables, trains boosted-tree models on gold and keeps trend and risk
summaries, all as DataFrame jobs that run on a Spark cluster.

Subpackages:

* ``functions`` - column expressions (JSON fields, text cleaning, numbers,
  timestamps, codecs).
* ``sources``   - declared schemas, table readers and stream sources.
* ``operators`` - DataFrame -> DataFrame transforms (ingest, alerts,
  medallion, models, reports).
* ``plans``     - batch jobs that read and write tables (refresh, training,
  trend maintenance).
* ``streaming`` - Structured Streaming jobs (ingest, alerting, notifications,
  continuous silver refresh).
* ``queries``   - one function per named query, taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "queries"]
