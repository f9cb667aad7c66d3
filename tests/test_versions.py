"""Exports and keyed tables that change by commits, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
from coastharm.jobs.reports import release_changes_job
from coastharm.operators.releases import release_changes

SCHEMA = "feature_id long, fetched_at timestamp, v double"
DAY = [dt.datetime(2024, 1, d) for d in range(1, 20)]


def test_releases_are_compared_in_one_shuffle(spark, sf0001):
    plan = release_changes_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(feature_id") == 1


def test_release_changes_name_what_differs(spark):
    schema = "feature_id long, fetched_at timestamp, matvardetal double, enhet string, contaminant string"
    nan = math.nan
    old = [(1, DAY[0], 1.0, "a", "Hg"), (2, DAY[0], 2.0, None, "Hg"), (3, DAY[0], nan, "a", "Pb"), (4, DAY[0], 4.0, "a", "Cd")]
    new = [(1, DAY[1], 1.0, "a", "Hg"), (2, DAY[1], 2.5, "b", "Hg"), (3, DAY[1], nan, "a", "Pb"), (5, DAY[1], 5.0, None, "Cu")]
    found = release_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect()
    assert sorted(tuple(r) for r in found) == [
        (2, "changed", ["enhet", "matvardetal"], "Hg", 2.0, 2.5),
        (4, "withdrawn", [], "Cd", 4.0, None),
        (5, "added", [], "Cu", None, 5.0),
    ]


def as_cells(row) -> list:
    """A table row as a workbook holds it: dates and NaN as text, other values as numbers, and empty text like none."""
    numbers = [float(v) if isinstance(v, (int, float)) else v for v in row]
    return [v.isoformat() if isinstance(v, dt.date) else "NaN" if v != v else v if v != "" else None for v in numbers]
