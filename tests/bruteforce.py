"""Plain-Python statement of the message and payload rules, row by row.

Used only by the tests, to check the Spark expressions row for row on the
real and the odd tables.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

JSON_WS = " \t\r\n"
KEYWORDS = ("cardiac", "hypertension", "diabetes")
PADDED_DECIMAL = re.compile(r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$", re.ASCII)
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INTEGER = re.compile(r"^[+-]?[0-9]+$")
STRICT_TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?Z$", re.ASCII)
LENIENT_TS = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|\+00:00)?$", re.ASCII)
DELIMS = set('[](){}/|\\<>!?@"^#$&~_,.:;*%+-')


class Raw(str):
    """Text of a JSON float as written."""


def _reject_constant(name):
    raise ValueError(name)


def parse_object(body: bytes):
    """The object as a dict of (kind, text) pairs, or a reason it is refused."""
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return None, "not_utf8"
    try:
        obj = json.loads(text, parse_float=Raw, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None, "not_json_object"
    if not isinstance(obj, dict):
        return None, "not_json_object"
    return obj, None


def kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, str) and not isinstance(v, Raw):
        return "string"
    if isinstance(v, (int, Raw)):
        return "number"
    if isinstance(v, dict):
        return "object"
    return "array"


def scalar_text(obj: dict, name: str):
    if name not in obj:
        return None
    v = obj[name]
    k = kind(v)
    if k == "string":
        return v
    if k == "number":
        return str(v)
    if k == "boolean":
        return "true" if v else "false"
    return None


def number_or_zero(obj: dict, name: str) -> float:
    v = obj.get(name)
    k = kind(v) if name in obj else None
    if k == "number":
        return float(v)
    if k == "string":
        m = PADDED_DECIMAL.match(v)
        if m:
            return float(m.group(1))
    return 0.0


def reported(obj: dict, name: str):
    v = obj.get(name)
    k = kind(v) if name in obj else None
    if k == "number":
        return float(v)
    if k == "string" and PADDED_DECIMAL.match(v):
        return float(PADDED_DECIMAL.match(v).group(1))
    return None


def condition(obj: dict) -> str:
    return scalar_text(obj, "MedicalCondition") or ""


def rule_score(obj: dict) -> float:
    risk = 0.0
    if number_or_zero(obj, "HeartRate") > 120:
        risk += 0.3
    if number_or_zero(obj, "BloodPressure") > 160:
        risk += 0.2
    if number_or_zero(obj, "Age") > 65:
        risk += 0.1
    if any(k in condition(obj).lower() for k in KEYWORDS):
        risk += 0.3
    return min(risk, 1.0)


def admission_given(obj: dict) -> bool:
    v = obj.get("DateOfAdmission")
    return isinstance(v, str) and v != ""


def render(ts: datetime) -> str:
    return ts.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def event_text(obj: dict, now: datetime) -> str:
    if admission_given(obj):
        return obj["DateOfAdmission"]
    return render(now)


def _to_instant(date: str, clock: str):
    try:
        base = datetime.strptime(date + "T" + clock.split(".")[0], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    frac = clock.split(".")[1] if "." in clock else ""
    micros = int((frac + "000000")[:6]) if frac else 0
    return base.replace(microsecond=micros, tzinfo=timezone.utc)


def parse_lenient(text):
    if not isinstance(text, str):
        return None
    m = LENIENT_TS.match(text)
    return _to_instant(m.group(1), m.group(2)) if m else None


def parse_strict(text):
    if not isinstance(text, str):
        return None
    m = STRICT_TS.match(text)
    if not m:
        return None
    return parse_lenient(text)


def reject_reason(body: bytes):
    obj, reason = parse_object(body)
    if reason:
        return reason
    if admission_given(obj) and parse_lenient(event_text(obj, datetime.now(timezone.utc))) is None:
        return "bad_event_time"
    return None


def trim(s):
    return None if s is None else re.sub(r"^\s+|\s+$", "", s)


def initcap(s):
    if s is None:
        return None
    out, start = [], True
    for ch in s:
        out.append(ch.upper() if start else ch.lower())
        start = ch.isspace() or ch in DELIMS
    return "".join(out)


def gender(s):
    low = None if s is None else s.lower()
    if low in ("male", "m"):
        return "Male"
    if low in ("female", "f"):
        return "Female"
    return "Unknown"


def safe_bigint(s):
    if s is None or not INTEGER.match(s):
        return None
    v = int(s)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def safe_double(s):
    if s is None:
        return None
    if s == "NaN":
        return math.nan
    return float(s) if DECIMAL.match(s) else None


def quality(age, hr, bp, temp, risk) -> str:
    def ok(v, lo, hi):
        return v is not None and not (isinstance(v, float) and math.isnan(v)) and lo <= v <= hi
    good = ok(age, 0, 120) and ok(hr, 40, 180) and ok(bp, 80, 200) and ok(temp, 90, 110) and ok(risk, 0, 1)
    return "VALID" if good else "INVALID"


def silver_fields(payload: str) -> dict:
    obj = json.loads(payload, parse_float=Raw)
    t = {n: scalar_text(obj, n) for n in (
        "Patient_ID", "Name", "Age", "Gender", "HeartRate", "BloodPressure", "Temperature",
        "MedicalCondition", "RiskScore", "DateOfAdmission", "EventTimestamp")}
    age, hr, bp = safe_bigint(t["Age"]), safe_double(t["HeartRate"]), safe_double(t["BloodPressure"])
    temp, risk = safe_double(t["Temperature"]), safe_double(t["RiskScore"])
    return {
        "Patient_ID": t["Patient_ID"],
        "Name": initcap(trim(t["Name"])),
        "Age": age,
        "Gender": gender(t["Gender"]),
        "HeartRate": hr, "BloodPressure": bp, "Temperature": temp,
        "MedicalCondition": trim(t["MedicalCondition"]),
        "RiskScore": risk,
        "DateOfAdmission": parse_strict(t["DateOfAdmission"]),
        "EventTimestamp": parse_strict(t["EventTimestamp"]),
        "DataQualityFlag": quality(age, hr, bp, temp, risk),
    }
