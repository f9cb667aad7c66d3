"""Operators on small invented rows: the semantics that are easy to get wrong."""

from __future__ import annotations

import math
import statistics

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coastharm.operators import columns, stats
from coastharm.operators.filters import exclude_purposes, filter_scope
from coastharm.operators.graph import connected_components
from coastharm.operators.joins import null_safe_left_join
from coastharm.operators.measures import censor_from_sign, convert_tissue, normalize_to_lipid
from coastharm.operators.reshape import sample_covariates, unpivot_factors, unpivot_measurements
from coastharm.plans import long as long_plan
from coastharm.schemas import DEFAULT_TARGET, feature_schema

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def features(spark, rows):
    """Delivered feature rows from dicts; absent fields are NULL."""
    schema = feature_schema()
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


BASE = dict(art="Abborre", provplatsmiljo="HAV-BRACKV", media="Biota", provtagningsdatum="2019-05-01",
            provtagningssyfte="RMO", provkodoriginal="P1", rapportkodlabb="R1", matvardetal=1.0,
            ntlkemiparameterid="CH07/678", organ="MUSKEL", provplatsnamn="St1", e=674000.0, n=6580000.0)


def lookup(spark):
    rows = [("PFOS", "PFAS", "CH07/678", "-"), ("PFDA", "PFAS", "CH07/553", "335-76-2"), ("Hg", "Metals", "CH01/86", "x"),
            ("fat_percentage", "Biological", "CH12/68", "-"), ("dry_weight_percentage", "Biological", "CH12/224", "-")]
    return spark.createDataFrame(rows, "contaminant string, substance_group string, UNIK_PARAMETERKOD string, CAS_number string")


def factors(spark):
    rows = [("PFOS", 16.0, 8.0, "invented"), ("PFOA", 2.0, None, "invented"), ("PFNA", None, 4.0, "invented")]
    return spark.createDataFrame(rows, "contaminant string, perch double, eelpout double, comment string")


def test_purposes_drop_null_and_excluded(spark):
    df = features(spark, [{**BASE, "provtagningssyfte": p} for p in ["NMO", "KO", None, "RMO", "rmo"]])
    assert sorted(r.provtagningssyfte for r in exclude_purposes(df).collect()) == ["RMO", "rmo"]


def test_scope_is_exact(spark):
    rows = [BASE, {**BASE, "art": "abborre"}, {**BASE, "media": "Biota "}, {**BASE, "provtagningsdatum": "2013-12-31"},
            {**BASE, "provtagningsdatum": "2023-12-31T10:00:00Z"}, {**BASE, "provtagningsdatum": "bad"}]
    assert filter_scope(features(spark, rows)).count() == 2


def test_factor_unpivot_loses_eelpout_only_factors(spark):
    got = sorted((r.contaminant, r.species_EN, r.TC) for r in unpivot_factors(factors(spark)).collect())
    assert got == [("PFOA", "perch", 2.0), ("PFOS", "eelpout", 8.0), ("PFOS", "perch", 16.0)]


def test_null_sample_ids_share_one_covariate_group(spark):
    rows = [{**BASE, "rapportkodlabb": None, "ntlkemiparameterid": "CH12/68", "matvardetal": v} for v in (1.0, 3.0)]
    rows.append({**BASE, "rapportkodlabb": None, "ntlkemiparameterid": "CH01/86", "matvardetal": 0.2})
    staged = long_plan.stage_measurements(features(spark, rows), lookup(spark))
    cov = sample_covariates(staged)
    metals = staged.where(F.col("substance_group") == "Metals")
    joined = long_plan.attach_sample_covariates(metals, cov).collect()
    assert [r.fat_percentage for r in joined] == [2.0]
    off = long_plan.attach_sample_covariates(metals, cov, match_nulls=False).collect()
    assert [r.fat_percentage for r in off] == [None]


def test_covariates_ignore_organ(spark):
    rows = [{**BASE, "ntlkemiparameterid": "CH12/68", "organ": "LEVER", "matvardetal": 5.0},
            {**BASE, "ntlkemiparameterid": "CH12/68", "organ": "MUSKEL", "matvardetal": 1.0}]
    cov = sample_covariates(long_plan.stage_measurements(features(spark, rows), lookup(spark))).collect()
    assert [(r.fat_percentage, r.dry_weight_percentage) for r in cov] == [(3.0, None)]


def test_tissue_conversion_of_pfas(spark):
    rows = [{**BASE, "matvardetal": 1.5, "matvstd": "q", "matosakerhet": 0.25},
            {**BASE, "matvardetal": 1.5, "organ": "LEVER"},
            {**BASE, "ntlkemiparameterid": "CH07/553", "matvardetal": 1.5}]
    out = long_plan.pfas_liver_equivalent(long_plan.stage_measurements(features(spark, rows), lookup(spark)), factors(spark))
    got = sorted((r.contaminant, r.organ, r.value, r.matvstd, r.uncertainty) for r in out.collect())
    assert got == [("PFOS", "Liver", 1.5, None, None), ("PFOS", "Liver", 24.0, "q", 0.25)]


def test_null_organ_is_not_converted(spark):
    df = spark.createDataFrame([("PFAS", None, 2.0, 3.0)], "substance_group string, organ string, value double, TC double")
    r = convert_tissue(df).collect()[0]
    assert (r.organ, r.value) == (None, 2.0)


def test_positions_count_each_distinct_point_once(spark):
    pts = [{**BASE, "provplatsnamn": "Sa1", "provtagningssyfte": "NMO"}] * 9
    pts.append({**BASE, "provplatsnamn": "Sa1", "e": 674100.0, "n": 6580100.0})
    pts.append({**BASE, "provplatsnamn": "Sa1", "e": 1.0, "n": None})
    pos = long_plan.station_positions(features(spark, pts)).collect()
    assert len(pos) == 1
    assert abs(pos[0].latitude - 59.3233009805) < 1e-8 and abs(pos[0].longitude - 18.0588829415) < 1e-8


def test_sign_censoring(spark):
    df = spark.createDataFrame([(2.0,), (0.0,), (-0.5,)], "value double")
    assert [(r.value, r.is_censored) for r in censor_from_sign(df).collect()] == [(2.0, False), (0.0, True), (0.5, True)]


def test_lipid_normalisation_drops_missing_or_zero_fat(spark):
    df = spark.createDataFrame(
        [("PCBs", "ng.g-1.ww-1", 2.0, f) for f in (0.5, None, 0.0)] + [("PCBs", "ng.g-1.lw-1", 2.0, None)],
        "substance_group string, unit string, value double, fat_percentage double",
    )
    got = [(r.unit, r.value) for r in normalize_to_lipid(df).collect()]
    assert got == [("ng.g-1.lw-1", 400.0), ("ng.g-1.lw-1", None), ("ng.g-1.lw-1", None), ("ng.g-1.lw-1", 2.0)]


def test_nan_values_are_dropped_when_staging(spark):
    rows = [{**BASE, "matvardetal": float("nan")}, BASE]
    assert long_plan.stage_measurements(features(spark, rows), lookup(spark)).count() == 1


def test_prune_keeps_a_column_with_one_zero(spark):
    df = spark.createDataFrame([(None, -1.0, -1.0, "a"), (None, None, 0.0, None)], "a double, b double, c double, d string")
    assert columns.prune_uninformative_columns(df).columns == ["c", "d"]


def test_prune_of_no_rows_drops_every_candidate(spark):
    df = spark.createDataFrame([], "a double, b double")
    assert columns.informative_columns(df, ["a", "b"]) == {"a": False, "b": False}


def test_conform_is_idempotent(spark):
    staged = long_plan.stage_measurements(features(spark, [BASE]), lookup(spark))
    once = columns.conform_schema(staged, DEFAULT_TARGET)
    twice = columns.conform_schema(once, DEFAULT_TARGET)
    assert once.schema == twice.schema and once.collect() == twice.collect()
    assert [f.name for f in once.schema.fields] == [n for n, _ in DEFAULT_TARGET]


def test_unpivot_yields_rows_times_columns_without_nulls(spark):
    df = spark.createDataFrame([("x", 1.0, 2.0), ("y", None, float("nan"))], "id string, a double, b double")
    out = unpivot_measurements(df, ["id"], ["a", "b"], {"a": "A hdr"})
    assert sorted((r.id, r.header, r.value) for r in out.collect()) == [("x", "A hdr", 1.0), ("x", "b", 2.0)]


def test_null_safe_join_keeps_row_count_on_unique_keys(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,), (None,)], "k string")
    right = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    got = sorted((r.k or "", r.v or 0) for r in null_safe_left_join(left, right, "k").collect())
    assert got == [("", 2), ("", 2), ("a", 1), ("b", 0)]


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["g1", "g2", None]), st.sampled_from([0.5, 1.0, 2.0, 3.25, 7.0, -1.0])), min_size=1, max_size=40))
def test_group_median_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in stats.group_median(df, ["g"], "v").collect()}
    want = {}
    for g in {g for g, _ in rows}:
        want[g] = statistics.median([v for gg, v in rows if gg == g])
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k]) for k in want)


def test_group_median_spreads_a_hot_group_over_partitions(spark):
    """One group holds most rows and spans every range partition; medians stay exact."""
    import random

    rng = random.Random(11)
    rows = [("hot", float(rng.randint(0, 5000))) for _ in range(6000)]
    rows += [("hot", 17.0)] * 500 + [("small", 2.0), ("small", 9.0), (None, 4.0), (None, None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(8)
    got = {r.g: (r.median, r.n) for r in stats.group_median(df, ["g"], "v", count="n").collect()}
    for g in ("hot", "small", None):
        values = [v for gg, v in rows if gg == g and v is not None]
        assert math.isclose(got[g][0], statistics.median(values)) and got[g][1] == len(values)


def test_theil_sen_and_mann_kendall_match_brute_force(spark):
    pts = [(2014, 1.0), (2015, 3.0), (2016, 2.0), (2017, 5.0), (2018, 4.0), (2019, 4.0)]
    med = spark.createDataFrame([("s", y, m) for y, m in pts], "k string, year int, median_value double")
    slopes = sorted((b[1] - a[1]) / (b[0] - a[0]) for i, a in enumerate(pts) for b in pts[i + 1:])
    s = sum((b[1] > a[1]) - (b[1] < a[1]) for i, a in enumerate(pts) for b in pts[i + 1:])
    ts = stats.theil_sen(med, ["k"]).collect()[0]
    mk = stats.mann_kendall(med, ["k"]).collect()[0]
    assert math.isclose(ts.slope, statistics.median(slopes))
    assert (ts.first_year, ts.last_year, ts.n_years) == (2014, 2019, 6)
    assert mk.s == s and math.isclose(mk.tau, s / 15)
    short = med.where(F.col("year") < 2018)
    assert stats.theil_sen(short, ["k"]).count() == 0


def test_approx_quantiles_are_close_in_rank(spark):
    values = [float(i % 97) for i in range(5000)]
    df = spark.createDataFrame([("c", v) for v in values], "k string, value double")
    row = stats.approx_quantiles(df, ["k"]).collect()[0]
    ordered = sorted(values)
    n = len(values)
    for q, got in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
        ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
        assert min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n


def test_approx_distinct_within_tolerance(spark):
    from coastharm.operators.coverage import approx_distinct_specimens

    rows = [("s1", f"p{i % 3000}") for i in range(9000)] + [("s2", f"q{i}") for i in range(7)] + [(None, None)]
    df = spark.createDataFrame(rows, "nationellt_provplatsid string, provkodoriginal string")
    got = {r.nationellt_provplatsid: (r.rows, r.specimens_approx) for r in approx_distinct_specimens(df).collect()}
    assert got["s1"][0] == 9000 and abs(got["s1"][1] - 3000) <= 300
    assert got["s2"] == (7, 7) and got[None] == (1, 0)


def test_connected_components_match_union_find(spark):
    edges = [("a", "x"), ("b", "x"), ("b", "y"), ("c", "z"), ("d", "w"), ("e", "w"), ("e", "v"), ("f", "v"), ("a", "a")]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    assert got == {n: find(n) for n in parent}


def test_outliers_flag_far_values_only(spark):
    vals = [1.0, 1.1, 0.9, 1.05, 0.95, 1.0, 50.0]
    df = spark.createDataFrame([("c", "u", None, v) for v in vals], "contaminant string, unit string, organ string, value double")
    flagged = stats.flag_outliers(df, ["contaminant", "unit", "organ"]).collect()
    assert [r.value for r in flagged] == [50.0]


def test_column_operators_on_dotted_names(spark):
    df = spark.createDataFrame([(1, "a", 2.0, None)], "`properties.x` int, `properties.y` string, z double, w string")
    stripped = columns.strip_column_prefix(df)
    assert stripped.columns == ["x", "y", "z", "w"]
    renamed = columns.select_rename(df, {"properties.y": "name", "z": "value"})
    assert renamed.columns == ["name", "value"] and renamed.first() == ("a", 2.0)
    assert columns.drop_columns(stripped, ["w", "absent"]).columns == ["x", "y", "z"]
    ranged = columns.select_column_ranges(stripped, [("y", "w"), "x", "z"])
    assert ranged.columns == ["y", "z", "w", "x"]
    with pytest.raises(ValueError):
        columns.select_column_ranges(stripped, [("w", "y")])
    with pytest.raises(ValueError):
        columns.strip_column_prefix(spark.createDataFrame([(1, 2)], "`properties.x` int, x int"))


def test_constants_unions_sorting_and_nan(spark):
    df = spark.createDataFrame([("b", float("nan")), (None, 1.0), ("a", None)], "k string, v double")
    with_consts = columns.add_constant_columns(df, {"class": ("Fish", "string"), "note": (None, "string")})
    assert dict(with_consts.dtypes)["note"] == "string"
    assert {r["class"] for r in with_consts.collect()} == {"Fish"}
    assert all(r.note is None for r in with_consts.collect())
    assert [r.k for r in columns.sort_by(df, "k").collect()] == ["a", "b", None]
    assert [r.v for r in columns.nan_to_null(df).collect() if r.k == "b"] == [None]
    other = spark.createDataFrame([("c", 7)], "k string, n int")
    both = columns.union_by_name([df, other, df])
    assert both.count() == 7 and both.columns == ["k", "v", "n"]
    assert both.where("n IS NULL").count() == 6


def test_value_and_list_filters(spark):
    from coastharm.operators.filters import exclude_group, filter_allow_list, require_values

    df = spark.createDataFrame(
        [("Strömmen", 1.0, "PCBs"), ("Brunnsviken", float("nan"), "Biological"), ("Other", None, None), ("Strömmen", 2.0, "Biological")],
        "station string, value double, substance_group string",
    )
    assert require_values(df, ["value"]).count() == 2
    assert filter_allow_list(df, "station", ["Strömmen", "Brunnsviken"]).count() == 3
    # A NULL group fails the inequality and is dropped, as a NULL purpose is.
    assert [r.substance_group for r in exclude_group(df).collect()] == ["PCBs"]


def test_fat_imputation_beats_the_overall_mean_on_held_out_samples(spark):
    """Made-up samples whose fat depends on station and species; a fifth is held out."""
    import random

    from coastharm.operators.imputation import impute_fat

    rng = random.Random(5)
    level = {("s1", "perch"): 1.0, ("s1", "eelpout"): 3.0, ("s2", "perch"): 6.0, ("s2", "eelpout"): 9.0}
    rows, truth = [], {}
    for i in range(400):
        station, species = rng.choice(list(level))
        year = rng.choice([2015, 2016, 2017])
        fat = level[(station, species)] + rng.uniform(-0.3, 0.3)
        sid = f"x{i}"
        held_out = i % 5 == 0
        if held_out:
            truth[sid] = fat
        rows.append(("service", sid, station, species, year, None if held_out else fat))
    rows.append(("service", "lonely", "s9", "pike", 2015, None))
    # The only observed sample of its source still serves as the overall mean.
    rows += [("sheet", "one", "s1", "perch", 2015, 2.5), ("sheet", "two", "s2", "pike", 2016, None)]
    df = spark.createDataFrame(rows, "source string, sample_ID string, station string, species_EN string, year int, fat_percentage double")
    got = {r.sample_ID: r for r in impute_fat(df).collect()}
    assert set(got) == set(truth) | {"lonely", "two"}
    assert (got["two"].fat_percentage, got["two"].method, got["two"].support) == (2.5, "overall", 1)
    assert got["lonely"].method == "overall" and got["lonely"].fat_percentage is not None
    observed = [r[5] for r in rows if r[0] == "service" and r[5] is not None]
    overall = sum(observed) / len(observed)
    model_error = sum(abs(got[s].fat_percentage - t) for s, t in truth.items()) / len(truth)
    baseline_error = sum(abs(overall - t) for t in truth.values()) / len(truth)
    assert model_error < 0.5 < baseline_error


def before_shuffle(rows) -> str:
    """What the plan does to rows before their last shuffle."""
    return rows._jdf.queryExecution().sparkPlan().toString().split("Exchange", 1)[1]
