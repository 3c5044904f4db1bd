"""The bronze, silver and gold tables of a service as one set that changes in whole steps.

Rows are written in loads, each laid out by the UTC day of the event. A version of the set
lists the loads of each table and the loads that later layers have read, so all three tables
change together, and a run knows what is new to it. Rows are replaced by writing their
days anew and leaving those days out of the older loads.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from contextlib import AbstractContextManager
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from vitalflow.functions import time as tf
from vitalflow.sources.schemas import BRONZE, GOLD, SILVER
from vitalflow.sources.tables import LOAD_ID, read_named
from vitalflow.sources.versions import VersionLog, writer_lease

DAY = "event_day"
TABLES = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}
#: The load that stands for the table as it was before this store.
GIVEN = "given"


def _of_days(rows: DataFrame, days: list[date]) -> DataFrame:
    """Rows of some days; the range of times lets Parquet skip what is outside it."""
    if not days:
        return rows.filter(F.lit(False))
    start, end = (F.lit(f"{d.isoformat()}T00:00:00Z").cast("timestamp") for d in (min(days), min(max(days), date.max - timedelta(1)) + timedelta(1)))
    late = F.col("EventTimestamp") < end if max(days) < date.max - timedelta(1) else F.lit(True)
    return rows.filter((F.col("EventTimestamp") >= start) & late & tf.utc_date(F.col("EventTimestamp")).isin(days))


class Layers:
    """Tables under ``root``, on top of those given in ``data_dir`` as ``<name>_readings.parquet``, which are only read."""

    def __init__(self, spark: SparkSession, root: str, data_dir: str | None = None):
        self.spark, self.root, self.data_dir = spark, root.rstrip("/"), data_dir
        self.log = VersionLog(spark, f"{self.root}/versions")

    def writer(self, seconds: float = 3600) -> AbstractContextManager[None]:
        """The right to change the tables, which one run has at a time."""
        return writer_lease(self.spark, self.root, seconds)

    def latest(self) -> tuple[int, dict]:
        """Number and content of the newest version: by table its ``loads``, the days ``gone`` from
        each, and the loads of the layer before that were ``seen``."""
        number, state = self.log.latest()
        given = [GIVEN] if self.data_dir else []
        return number, state or {t: {"loads": list(given), "gone": {}, "seen": []} for t in TABLES}

    def unseen(self, state: dict, source: str, target: str) -> list[str]:
        """Loads of ``source`` that ``target`` was not yet refreshed from."""
        seen = set(state[target]["seen"])
        return [x for x in state[source]["loads"] if x not in seen]

    def read(self, table: str, state: dict | None = None, loads: Iterable[str] | None = None, days: list[date] | None = None) -> DataFrame:
        """Rows of a table as of a version (default: the newest), of some loads or days only if given."""
        schema, own = TABLES[table], (state or self.latest()[1])[table]
        loads = own["loads"] if loads is None else list(loads)
        gone = {x: [date.fromisoformat(d) for d in own["gone"].get(x, [])] for x in loads}
        parts = []
        if GIVEN in loads:
            given = read_named(self.spark, self.data_dir, f"{table}_readings", schema)
            given = given if days is None else _of_days(given, days)
            parts.append(given.filter(~F.coalesce(tf.utc_date(F.col("EventTimestamp")).isin(gone[GIVEN]), F.lit(False))) if gone[GIVEN] else given)
        if written := [x for x in loads if x != GIVEN]:
            stored = StructType([*schema.fields, StructField(LOAD_ID, StringType()), StructField(DAY, DateType())])
            rows = self.spark.read.schema(stored).option("basePath", f"{self.root}/{table}").parquet(*[f"{self.root}/{table}/{LOAD_ID}={x}" for x in written])
            rows = rows if days is None else rows.filter(F.col(DAY).isin(days)) if days else rows.filter(F.lit(False))
            for load in written:
                if gone[load]:
                    rows = rows.filter((F.col(LOAD_ID) != load) | ~F.coalesce(F.col(DAY).isin(gone[load]), F.lit(False)))
            parts.append(rows.select(*schema.fieldNames()))
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schema)

    def write(self, table: str, rows: DataFrame, load: str | None = None) -> str:
        """Write rows as a load that no version names yet; returns its name."""
        load = load or uuid.uuid4().hex[:12]
        laid_out = rows.select(*TABLES[table].fieldNames(), tf.utc_date(F.col("EventTimestamp")).alias(DAY)).hint("rebalance", DAY)
        laid_out.write.partitionBy(DAY).mode("overwrite").parquet(f"{self.root}/{table}/{LOAD_ID}={load}")
        return load

    def days_written(self, table: str, load: str) -> list[date]:
        """The days a written load has rows of, told by its folders without reading any."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}/{LOAD_ID}={load}")
        entries = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
        values = [name.removeprefix(f"{DAY}=") for name in (e.getPath().getName() for e in entries) if name.startswith(f"{DAY}=")]
        return [date.fromisoformat(v) for v in values if v != "__HIVE_DEFAULT_PARTITION__"]

    def staged(self, rows: DataFrame) -> DataFrame:
        """Write rows once that a run needs several times."""
        path = f"{self.root}/staged/{uuid.uuid4().hex[:12]}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def days_of(rows: DataFrame) -> list[date]:
    """The UTC days of the rows' events: a few hundred, however many rows."""
    return [r[0] for r in rows.select(tf.utc_date(F.col("EventTimestamp")).alias("day")).distinct().collect() if r[0] is not None]
