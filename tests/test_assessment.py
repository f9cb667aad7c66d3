"""Nearest stations against brute force, factor workbooks, and the run from raw pages to the long table."""

from __future__ import annotations

import datetime as dt
import io
import json
import math
import os
import random
import tempfile
from coastharm.operators.nearest import nearest_other


def test_nearest_matches_brute_force(spark):
    rng = random.Random(5)
    points = [("a", f"p{i}", float(rng.randrange(0, 40) * 900), float(rng.randrange(0, 40) * 900)) for i in range(150)]
    points += [("a", "far", 9e9, -9e9), ("b", "alone", 0.0, 0.0), ("c", "x", 5.0, 5.0), ("c", "y", 5.0, 5.0)]
    targets = [p for p in points if p[1] in ("far", "alone", "x", "y") or int(p[1][1:]) % 4 == 0]
    schema = "g string, name string, x double, y double"
    found = nearest_other(spark.createDataFrame(points, schema), spark.createDataFrame(targets, schema), "g", "name")
    expected = {}
    for g, name, x, y in points:
        near = [(math.sqrt((x - tx) ** 2 + (y - ty) ** 2), t) for tg, t, tx, ty in targets if tg == g and t != name]
        expected[name] = min(near) if near else (None, None)
    assert {r["name"]: (r.distance, r.nearest) for r in found.collect()} == expected


HEADER = ["eelpout", "note", "contaminant", "perch"]


def feature(number, **fields):
    """A made-up perch measurement of the service."""
    common = {
        "provkodoriginal": "F1", "provtagningsdatum": "2019-09-03T00:00:00Z", "nationellt_provplatsid": "7", "provplatsnamn": "Sa1",
        "provplatstyp": "Bakgrund", "provplatsmiljo": "HAV-BRACKV", "media": "Biota", "provtagningssyfte": "RMO", "art": "Abborre",
        "organ": "MUSKEL", "kon": "F", "antal": 1, "rapportkodlabb": "L1", "enhet": "ng.g-1.vv-1", "e": 500000.0, "n": 6500000.0,
    }
    return {"id": None if number is None else f"results.{number}", "properties": common | fields}
