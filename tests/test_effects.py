"""Coast-wide trends and censored levels against plain Python, on the small and the odd tables and on made-up rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from coastharm.functions.normal import log_cdf_and_ratio
from coastharm.jobs import effects
from coastharm.jobs.effects_sql import COASTWIDE_TREND_SQL
from coastharm.operators.censored import censored_levels
from coastharm.operators.effects import specimen_profiles
from oracle import assert_same


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_coastwide_trends(spark, tables, request):
    folder = request.getfixturevalue(tables)
    found = effects.coastwide_trend_job(spark, folder)
    assert found.columns == ["contaminant", "organ", "unit", "stations", "s", "z", "p_value", "slope"]
    assert_same(found.drop("p_value"), folder, COASTWIDE_TREND_SQL)
    for r in found.collect():
        assert math.isclose(r.p_value, math.erfc(abs(r.z) / math.sqrt(2)), rel_tol=1e-12)


def test_normal_distribution_in_both_tails():
    log_cdf, ratio = log_cdf_and_ratio(np.array([-1e4, -35.0001, -34.9999, 0.0, 9.0]))
    assert np.allclose(ratio, [1e4 + 1e-4, 35.0286, 35.0284, math.sqrt(2 / math.pi), 1.0279773e-18], rtol=1e-5)
    assert math.isclose(log_cdf[3], math.log(0.5)) and math.isclose(log_cdf[1] - log_cdf[2], -0.0002 * ratio[1], rel_tol=1e-4)


def likelihood(rows: list[tuple[float, bool]], mu: float, sigma: float) -> float:
    total = 0.0
    for value, below in rows:
        x = (math.log(value) - mu) / sigma
        total += math.log(0.5 * math.erfc(-x / math.sqrt(2))) if below else -math.log(sigma) - x * x / 2
    return total


def test_censored_levels_have_the_greatest_likelihood(spark):
    """Made-up groups: no, few and mostly censored values, limits far above and below, and too few measured ones."""
    rng = random.Random(3)
    measured = lambda n: [(math.exp(rng.gauss(1, 0.7)), False) for _ in range(n)]
    groups = {
        "plain": measured(30),
        "few": measured(30) + [(1.5, True)] * 4 + [(0.9, True)],
        "most": [(5.0, False), (5.5, False)] + [(4.0, True), (3.0, True)] * 100,
        "above": measured(5) + [(1e6, True)] * 50,
        "below": measured(5) + [(1e-3, True)] * 50,
        None: measured(8) + [(2.0, True)] * 8,
        "one value": [(2.0, False)] * 5 + [(1.0, True)],
        "none": [(2.0, True)] * 5,
    }
    rows = [(name, value, below) for name, own in groups.items() for value, below in own]
    found = {r.name: r for r in censored_levels(spark.createDataFrame(rows, "name string, value double, is_censored boolean"), ["name"]).collect()}
    assert set(found) == set(groups) - {"one value", "none"}
    logs = [math.log(v) for v, _ in groups["plain"]]
    assert math.isclose(found["plain"].geometric_mean, math.exp(np.mean(logs))) and math.isclose(found["plain"].geometric_sd, math.exp(np.std(logs)))
    for name, r in found.items():
        assert (r.n, r.censored) == (len(groups[name]), sum(below for _, below in groups[name]))
        mu, sigma = math.log(r.geometric_mean), math.log(r.geometric_sd)
        best = likelihood(groups[name], mu, sigma)
        for step in (1e-4, 1e-2, 0.5):
            others = [(mu + step * a, sigma * math.exp(step * b)) for a in (-1, 0, 1) for b in (-1, 0, 1) if a or b]
            assert all(likelihood(groups[name], *other) < best for other in others), name


def test_censored_levels_of_all_series(spark, sf001):
    found = effects.censored_levels_job(spark, sf001)
    assert found.columns == ["contaminant", "species_EN", "organ", "unit", "year", "n", "censored", "geometric_mean", "geometric_sd"]
    rows = found.collect()
    keys = defaultdict(int)
    for r in rows:
        keys[r[:5]] += 1
        assert 0 < r.geometric_mean < math.inf and 1 < r.geometric_sd < math.inf and r.n - r.censored >= 2
    assert rows and set(keys.values()) == {1} and any(r.censored for r in rows)


def test_profiles_read_each_table_once(spark):
    columns = "specimen_ID string, station_code_SGU string, date date, species_EN string, sex string, contaminant string, organ string, unit string, value double, is_censored boolean"
    rows = [("a", "s", None, "perch", sex, "Hg", "liver", "ng", value, flag) for sex, value, flag in (("f", 1.0, False), ("m", 4.0, None), (None, 2.0, True), ("f", 3.0, False))]
    table = spark.createDataFrame(rows, columns)
    found = specimen_profiles(table, table.select("specimen_ID", "contaminant", "value"))
    assert found._jdf.queryExecution().sparkPlan().toString().count("Scan ExistingRDD") == 2
    (profile,) = found.collect()
    assert (profile.station_code_SGU, profile.date, profile.species_EN, profile.sex) == ("s", None, "perch", None)
    assert [tuple(x) for x in profile.contaminants] == [("Hg", "liver", "ng", 2.5, True)]
    assert [tuple(x) for x in profile.biology] == [("Hg", 2.5)]
