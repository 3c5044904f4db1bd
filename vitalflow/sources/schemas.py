"""Declared schemas of every table and message; nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


READING_MESSAGES = _schema(
    ("message_id", LongType()),
    ("publish_ts", TimestampType()),
    ("body", BinaryType()),
)

BRONZE = _schema(
    ("Patient_ID", StringType()),
    ("EventTimestamp", TimestampType()),
    ("payload", StringType()),
    ("IngestionID", StringType()),
    ("IngestionTS", TimestampType()),
    ("ProcessingTS", TimestampType()),
)

SILVER = _schema(
    ("Patient_ID", StringType()),
    ("Name", StringType()),
    ("Age", LongType()),
    ("Gender", StringType()),
    ("HeartRate", DoubleType()),
    ("BloodPressure", DoubleType()),
    ("Temperature", DoubleType()),
    ("MedicalCondition", StringType()),
    ("RiskScore", DoubleType()),
    ("DateOfAdmission", TimestampType()),
    ("EventTimestamp", TimestampType()),
    ("DataQualityFlag", StringType()),
    ("IngestionID", StringType()),
    ("IngestionTS", TimestampType()),
    ("ProcessingTS", TimestampType()),
)

GOLD = SILVER

ALERT_ENVELOPES = _schema(
    ("envelope_id", LongType()),
    ("received_ts", TimestampType()),
    ("subscription", StringType()),
    ("message", _schema(
        ("data", StringType()),
        ("message_id", StringType()),
        ("publish_time", StringType()),
    )),
)

ALERT = _schema(
    ("Patient_ID", StringType()),
    ("RiskScore", DoubleType()),
    ("EventTimestamp", StringType()),
    ("ingestion_id", StringType()),
)

FEATURE_COLUMNS = [
    "Patient_ID", "Name", "Age", "Gender", "HeartRate", "BloodPressure",
    "Temperature", "RiskScore", "MedicalCondition", "DateOfAdmission",
]

REPORT_COLUMNS = [
    "Patient_ID", "Name", "Age", "Gender", "MedicalCondition",
    "HeartRate", "BloodPressure", "Temperature", "RiskScore",
]

SILVER_COLUMNS = SILVER.fieldNames()
BRONZE_COLUMNS = BRONZE.fieldNames()
READING_KEY = ["Patient_ID", "EventTimestamp"]
