"""Scheduled jobs over the stored layers: ingest, refresh and corrections.

A refresh reads only loads that it has not read before. Bronze rows whose key silver lacks are
appended to silver, then VALID silver rows whose key gold lacks to gold, and both appear
in one step with the record of what was read. A run that fails changes nothing, a rerun
appends nothing, and a second run at the same time is refused. Keys are looked up only in the
days of the new rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.functions import time as tf
from vitalflow.operators import medallion
from vitalflow.sources.layers import Layers, days_of
from vitalflow.sources.schemas import READING_KEY, SILVER_COLUMNS
from vitalflow.streaming import jobs

FEATURE_VIEW = "gold_features"


@dataclass
class RefreshResult:
    silver_rows: DataFrame
    gold_rows: DataFrame
    features: DataFrame

    def appended(self) -> DataFrame:
        """Appended rows of both layers, ``layer`` saying where."""
        return (self.silver_rows.select(F.lit("silver").alias("layer"), *SILVER_COLUMNS)
                .unionByName(self.gold_rows.select(F.lit("gold").alias("layer"), *SILVER_COLUMNS)))


def _append_new(layers: Layers, state: dict, source: str, target: str, rows: DataFrame, days: list[date]) -> list[str]:
    """Write those of ``rows``, all of some ``days``, whose key ``target`` lacks as a load of it, and note in ``state`` what was read."""
    loads = []
    if not rows.isEmpty():
        loads = [layers.write(target, medallion.new_by_key(rows, layers.read(target, state, days=days)))]
    state[target]["seen"] = list(state[source]["loads"])
    state[target]["loads"] = state[target]["loads"] + loads
    return loads


def _refresh(layers: Layers, now: Column, dedup: bool, view_name: str) -> RefreshResult:
    number, state = layers.latest()
    silver_loads, gold_loads = [], []
    if fresh := layers.unseen(state, "bronze", "silver"):
        candidates = medallion.silver_candidates(layers.read("bronze", state, fresh), now)
        staged = layers.staged(medallion.dedup_readings(candidates) if dedup else candidates)
        silver_loads = _append_new(layers, state, "bronze", "silver", staged, days_of(staged))
    if fresh := layers.unseen(state, "silver", "gold"):
        # The folders of a load that was just written tell its days; only older loads are read for them.
        older = medallion.gold_valid_filter(layers.read("silver", state, [x for x in fresh if x not in silver_loads]))
        days = {*days_of(older), *(d for x in silver_loads for d in layers.days_written("silver", x))}
        gold_loads = _append_new(layers, state, "silver", "gold", medallion.gold_valid_filter(layers.read("silver", state, fresh)), sorted(days))
    if state != layers.latest()[1]:
        layers.log.publish(number + 1, state)
    features = medallion.feature_projection(layers.read("gold", state))
    features.createOrReplaceTempView(view_name)
    return RefreshResult(layers.read("silver", state, silver_loads), layers.read("gold", state, gold_loads), features)


def medallion_refresh(layers: Layers, now: datetime | None = None, dedup: bool = False, view_name: str = FEATURE_VIEW) -> RefreshResult:
    """Load new bronze rows into silver, new valid silver rows into gold, and replace the feature view.

    Raises WriterBusy while another run changes the same tables."""
    with layers.writer():
        return _refresh(layers, tf.now_literal(now), dedup, view_name)


def ingest_to_gold(layers: Layers, messages: DataFrame, now: datetime | None = None, view_name: str = FEATURE_VIEW) -> RefreshResult:
    """Append new messages of a stream to bronze, quarantine those refused, then refresh silver and gold.

    The stream's checkpoint is kept with the tables, so each message is read once over all runs.
    A batch that is repeated after a failure writes its load anew instead of a second one."""
    def append(batch: DataFrame, batch_id: int) -> None:
        load = jobs.batch_name(batch, batch_id)
        with jobs.landing(batch, now) as (good, bad):
            jobs.write_batch(bad, f"{layers.root}/rejects", batch_id)
            number, state = layers.latest()
            if load not in state["bronze"]["loads"]:
                layers.write("bronze", good, load)
                state["bronze"]["loads"] = state["bronze"]["loads"] + [load]
                layers.log.publish(number + 1, state)

    with layers.writer():
        jobs.run_to_end(messages.writeStream.foreachBatch(append).option("checkpointLocation", f"{layers.root}/checkpoints/messages").trigger(availableNow=True).start())
        return _refresh(layers, tf.now_literal(now), dedup=False, view_name=view_name)


def corrections(bronze: DataFrame, silver: DataFrame, now: Column) -> DataFrame:
    """For each key that silver holds without a VALID row, the VALID reading in bronze that came last."""
    bad = silver.groupBy(*READING_KEY).agg(F.max(F.col("DataQualityFlag") == medallion.VALID).alias("good")).filter("not good").drop("good")
    valid = medallion.gold_valid_filter(medallion.silver_candidates(bronze, now)).join(bad, READING_KEY, "left_semi").select(*SILVER_COLUMNS)
    rest = [c for c in SILVER_COLUMNS if c not in [*READING_KEY, "IngestionTS", "IngestionID"]]
    last = valid.groupBy(*READING_KEY).agg(F.max(F.struct("IngestionTS", "IngestionID", *rest)).alias("last"))
    return last.select(*READING_KEY, "last.*").select(*SILVER_COLUMNS)


def reload_corrections(layers: Layers, now: datetime | None = None) -> DataFrame:
    """Put valid deliveries in the place of readings that were first loaded in a bad version; returns them.

    The days with corrections are written anew, all other rows as they were, and one version
    brings in the new files of silver and gold together. Until then readers see the old ones."""
    with layers.writer():
        number, state = layers.latest()
        found = layers.staged(corrections(layers.read("bronze", state), layers.read("silver", state), tf.now_literal(now)))
        if days := days_of(found):
            others = layers.read("silver", state, days=days).join(found.select(*READING_KEY), READING_KEY, "left_anti").select(*SILVER_COLUMNS)
            silver_load = layers.write("silver", others.unionByName(found))
            gold_load = layers.write("gold", medallion.new_by_key(found, layers.read("gold", state, days=days)))
            own = state["silver"]
            own["gone"] = {x: sorted({*own["gone"].get(x, []), *(d.isoformat() for d in days)}) for x in own["loads"]}
            own["loads"] = own["loads"] + [silver_load]
            state["gold"]["loads"] = state["gold"]["loads"] + [gold_load]
            layers.log.publish(number + 1, state)
        return found


__all__ = ["FEATURE_VIEW", "RefreshResult", "corrections", "ingest_to_gold", "medallion_refresh", "reload_corrections"]
