"""Jobs without a SQL statement, checked against plain-Python replays on the real tables."""

import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest
from kiln.plans import tracking

SCALES = ["sf0.01", "odd"]
INT_TEXT = re.compile(r"^[+-]?[0-9]+$")


def path(scale, table):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale, f"{table}.parquet")


def as_zone(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if math.isfinite(v) and v == math.floor(v) else None
    if isinstance(v, str) and INT_TEXT.match(v.strip()):
        return int(v.strip())
    return None


def as_distance(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str):
        try:
            x = float(v.strip())
        except ValueError:
            return None
    else:
        return None
    return x if math.isfinite(x) else None


def trip_valid(t):
    if not isinstance(t, dict):
        return False
    pu, do, d = as_zone(t.get("PULocationID")), as_zone(t.get("DOLocationID")), as_distance(t.get("trip_distance"))
    return pu is not None and do is not None and d is not None and 1 <= pu <= 265 and 1 <= do <= 265 and 0 < d <= 100


def trips_of(endpoint, body):
    if body is None or not body.strip():
        return None
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    if endpoint == "/predict":
        return [obj]
    trips = obj.get("trips")
    return trips if isinstance(trips, list) else None


def expected_verdict(endpoint, body):
    trips = trips_of(endpoint, body)
    if trips is None:
        return None, False, "unparseable"
    n = len(trips)
    if not all(trip_valid(t) for t in trips):
        return n, False, "invalid_trip"
    if n == 0:
        return n, False, "empty"
    if n > 1000:
        return n, False, "too_many"
    return n, True, None


def replay_registry(events):
    versions, registered_at_seq, stage = {}, {}, {}
    for e in sorted(events, key=lambda e: e["seq"]):
        name = e["name"]
        if e["action"] == "register":
            v = versions.get(name, 0) + 1
            versions[name] = v
            registered_at_seq[(name, v)] = e["seq"]
            stage[(name, v)] = "None"
        elif e["action"] == "transition":
            key = (name, e["version"])
            if key not in stage:
                continue
            s = e["stage"]
            if e["archive_existing"] and s in ("Staging", "Production"):
                for other, st in list(stage.items()):
                    if other[0] == name and other != key and st == s:
                        stage[other] = "Archived"
            stage[key] = s
    return stage


@pytest.mark.parametrize("scale", SCALES)
def test_current_stages_match_event_replay(spark, scale):
    events = pq.read_table(path(scale, "registry_events")).to_pylist()
    expected = replay_registry(events)
    got = {(r["name"], r["version"]): r["stage"]
           for r in tracking.current_stages(spark, os.path.dirname(path(scale, "trips"))).collect()}
    assert got == expected
