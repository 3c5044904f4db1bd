"""Message parsing, scoring and ingest, row for row against the plain-Python rules."""

from datetime import datetime, timezone

import duckdb
import pytest

from tests import bruteforce as bf
from vitalflow.operators import alerts, ingest
from vitalflow.sources import schemas
from vitalflow.sources.tables import read_named

NOW = datetime(2026, 4, 1, 12, 0, 0, 123456, tzinfo=timezone.utc)


def _bodies(path):
    con = duckdb.connect()
    rows = con.execute(f"select message_id, body from '{path}/reading_messages.parquet'").fetchall()
    return [(mid, bytes(b)) for mid, b in rows]


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def table(request, spark):
    path = request.getfixturevalue(request.param)
    return read_named(spark, path, "reading_messages", schemas.READING_MESSAGES), _bodies(path)


def _multiset(rows):
    out = {}
    for r in rows:
        out[r] = out.get(r, 0) + 1
    return out


def test_parse_messages_matches_python(table):
    df, bodies = table
    got = _multiset((r.message_id, r.parsed, r.field_count, r.Patient_ID)
                    for r in ingest.parse_messages(df).collect())
    want = []
    for mid, body in bodies:
        obj, reason = bf.parse_object(body)
        if reason:
            want.append((mid, False, None, None))
        else:
            pid = bf.scalar_text(obj, "Patient_ID") if bf.kind(obj.get("Patient_ID")) in ("string", "number") else None
            want.append((mid, True, len(obj), pid))
    assert got == _multiset(want)


def test_rule_scores_match_python(table):
    df, bodies = table
    got = _multiset((r.message_id, r.risk_score) for r in alerts.rule_risk_score(df).collect())
    want = _multiset((mid, bf.rule_score(obj)) for mid, body in bodies
                     for obj, reason in [bf.parse_object(body)] if not reason)
    assert got == want


def test_vitals_defaults_match_python(table):
    df, bodies = table
    got = _multiset(tuple(r) for r in alerts.vitals_defaults(df).collect())
    want = _multiset(
        (mid, bf.number_or_zero(obj, "HeartRate"), bf.number_or_zero(obj, "BloodPressure"),
         bf.number_or_zero(obj, "Age"), bf.condition(obj))
        for mid, body in bodies for obj, reason in [bf.parse_object(body)] if not reason)
    assert got == want


def test_high_risk_alerts_match_python(table):
    df, bodies = table
    got = _multiset(tuple(r) for r in alerts.high_risk_alerts(df, now=NOW).collect())
    want = []
    for mid, body in bodies:
        obj, reason = bf.parse_object(body)
        if not reason and bf.rule_score(obj) >= 0.8:
            want.append((mid, bf.scalar_text(obj, "Patient_ID"), bf.rule_score(obj), bf.event_text(obj, NOW)))
    assert got == _multiset(want)
    assert all(r[2] in (0.8, 0.8999999999999999) for r in want)


def test_reported_risk_alerts_match_python(table):
    df, bodies = table
    got = _multiset(tuple(r) for r in alerts.reported_risk_alerts(df, now=NOW).collect())
    want = []
    for mid, body in bodies:
        obj, reason = bf.parse_object(body)
        if not reason and (bf.reported(obj, "RiskScore") or 0) >= 0.8 and bf.reported(obj, "RiskScore") is not None:
            want.append((mid, bf.scalar_text(obj, "Patient_ID"), bf.reported(obj, "RiskScore"), bf.event_text(obj, NOW)))
    assert got == _multiset(want)


def test_rejects_and_bronze_partition_the_messages(table):
    df, bodies = table
    got = _multiset((r.message_id, r.reason) for r in ingest.bronze_rejects(df).collect())
    want = _multiset((mid, bf.reject_reason(body)) for mid, body in bodies if bf.reject_reason(body))
    assert got == want
    assert ingest.bronze_envelope(df, now=NOW).count() + sum(want.values()) == len(bodies)


def test_bronze_payload_round_trip(table):
    import json
    df, bodies = table
    rows = ingest.bronze_envelope(df, now=NOW).collect()
    want = []
    for mid, body in bodies:
        if bf.reject_reason(body):
            continue
        obj, _ = bf.parse_object(body)
        payload = {k: v for k, v in obj.items() if not k.startswith("_")}
        payload["EventTimestamp"] = bf.event_text(obj, NOW)
        want.append(json.dumps(payload, sort_keys=True))
    got = [json.dumps(json.loads(r.payload, parse_float=bf.Raw), sort_keys=True) for r in rows]
    assert _multiset(got) == _multiset(want)
    for r in rows:
        assert r.IngestionTS <= r.ProcessingTS
    assert len({r.IngestionID for r in rows}) == len(rows)


def test_private_keys_dropped_in_body_order(table):
    df, bodies = table
    got = _multiset((r.message_id, tuple(r["keys"])) for r in ingest.drop_private_keys(df).collect())
    want = _multiset((mid, tuple(k for k in obj if not k.startswith("_")))
                     for mid, body in bodies for obj, reason in [bf.parse_object(body)] if not reason)
    assert got == want


def test_odd_bodies_are_parsed_and_scored_as_before(spark):
    # bodies made up for the test; ids repeat, and one is null
    risky = '{"HeartRate": 130.50, "BloodPressure": " 170 ", "MedicalCondition": "Cardiac"%s}'
    rows = [
        (1, risky % "", 0.8), (1, risky % "", 0.8), (None, risky % ', "Age": 70', 0.8999999999999999),
        (2, risky % ', "more": {"a": [1.50, {}]}', 0.8), (3, risky % ', "note": "} 5 \\ufdd0"', 0.8), (4, risky % "" + " {}", None), (5, risky % ', "a": {}' + "]", None),
        (6, '{"HeartRate": "130x", "BloodPressure": 170, "MedicalCondition": "cardiac"}', None), (7, "{}", None), (8, "", None), (9, None, None),
    ]
    bodies = [(i, NOW, None if b is None else b.encode()) for i, b, _ in rows]
    got = alerts.alert_filter(spark.createDataFrame(bodies, schemas.READING_MESSAGES)).collect()
    assert _multiset(tuple(r) for r in got) == _multiset((i, risk) for i, _, risk in rows if risk)
