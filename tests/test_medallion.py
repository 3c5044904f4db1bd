"""Silver extraction, incremental loads and the refresh job."""

import math
import uuid

import pytest
from pyspark.sql import functions as F
from vitalflow.plans import refresh
from vitalflow.sources import schemas
from vitalflow.sources.layers import Layers
from vitalflow.sources.tables import read_named

FIELDS = ["Patient_ID", "Name", "Age", "Gender", "HeartRate", "BloodPressure", "Temperature",
          "MedicalCondition", "RiskScore", "DateOfAdmission", "EventTimestamp", "DataQualityFlag"]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "tzinfo") and v is not None and hasattr(v, "microsecond"):
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def bronze(request, spark):
    path = request.getfixturevalue(request.param)
    return path, read_named(spark, path, "bronze_readings", schemas.BRONZE)


def test_first_load_wins_and_batches_keep_copies(spark, tmp_path):
    # Made-up readings for the test.
    def payload(pid, ts, hr):
        return ('{"Patient_ID": "%s", "Name": "a", "Age": 40, "Gender": "f", "HeartRate": %s, '
                '"BloodPressure": 120.0, "Temperature": 98.6, "MedicalCondition": "Asthma", '
                '"RiskScore": 0.25, "EventTimestamp": "%s"}' % (pid, hr, ts))
    rows = [("P1", None, payload("P1", "2024-01-01T10:00:00Z", 250.0), str(uuid.uuid4()), None, None),
            ("P1", None, payload("P1", "2024-01-01T10:00:00Z", 80.0), str(uuid.uuid4()), None, None),
            ("P2", None, payload("P2", "2024-01-01T10:00:00Z", 300.0), str(uuid.uuid4()), None, None)]
    ts = F.to_timestamp(F.lit("2024-01-01 10:00:01"))
    df = spark.createDataFrame(rows, schemas.BRONZE).withColumns({c: ts for c in ("EventTimestamp", "IngestionTS", "ProcessingTS")})

    def load(layers, rows):
        number, state = layers.latest()
        state["bronze"]["loads"].append(layers.write("bronze", rows))
        layers.log.publish(number + 1, state)

    layers = Layers(spark, str(tmp_path / "a"))
    load(layers, df)
    res = refresh.medallion_refresh(layers)
    assert res.silver_rows.count() == 3          # both copies of P1's key land together
    assert res.gold_rows.count() == 1            # only the valid P1 row
    load(layers, df.filter(F.col("Patient_ID") == "P2").withColumn("payload", F.regexp_replace("payload", "300.0", "80.0")))
    assert refresh.medallion_refresh(layers).silver_rows.count() == 0         # the invalid first load blocks the correction
    other = Layers(spark, str(tmp_path / "b"))
    load(other, df)
    assert refresh.medallion_refresh(other, dedup=True).silver_rows.count() == 2
