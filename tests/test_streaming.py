"""Streams give the batch answer after arrivals in several deliveries and a restart."""

from __future__ import annotations

import datetime as dt
import os

from coastharm.jobs.tables import Tables
from coastharm.operators.filters import filter_scope
from coastharm.session import local_path, setting, work_dir
from coastharm.streaming import jobs as S

SCHEMA = "feature_id long, fetched_at timestamp, provtagningsdatum string, matvardetal double"


def rows_in_deliveries():
    t = dt.datetime(2024, 1, 8, 12)
    first = [(1, t, "2019-05-01", 1.0), (2, t, "2019-05-01", 2.0), (3, t, None, 3.0)]
    # A re-delivery with a newer fetch time, an older version arriving late, and an exact repeat.
    second = [(1, t + dt.timedelta(days=40), "2019-05-01", 1.5), (2, t - dt.timedelta(days=3), "2019-05-01", 9.0),
              (3, t, None, 3.0)]
    return first, second


def deliver(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(folder)


def test_fetch_count_stream_counts_late_rows(spark):
    root = work_dir(spark, "test_fetch_counts")
    first, second = rows_in_deliveries()
    schema = spark.createDataFrame([], SCHEMA).schema
    deliver(spark, first, f"{root}/src/d=1")
    S.start_fetch_counts(spark, f"{root}/src", schema, f"{root}/sink", f"{root}/ck").awaitTermination()
    deliver(spark, second, f"{root}/src/d=2")
    S.start_fetch_counts(spark, f"{root}/src", schema, f"{root}/sink", f"{root}/ck").awaitTermination()
    S.start_fetch_counts(spark, f"{root}/src", schema, f"{root}/sink", f"{root}/ck").awaitTermination()
    got = {(r.fetch_day, r.sampling_year): r.rows for r in S.read_fetch_counts(spark, f"{root}/sink").collect()}
    assert got == {
        (dt.date(2024, 1, 8), 2019): 2, (dt.date(2024, 1, 8), None): 2,
        (dt.date(2024, 2, 17), 2019): 1, (dt.date(2024, 1, 5), 2019): 1,
    }


def test_fetch_counts_keep_few_state_parts(spark):
    root = work_dir(spark, "test_state_parts")
    first, _ = rows_in_deliveries()
    deliver(spark, first, f"{root}/src/d=1")
    partitions = "spark.sql.shuffle.partitions"
    before = spark.conf.get(partitions)
    with setting(spark, partitions, 40):
        S.start_fetch_counts(spark, f"{root}/src", spark.createDataFrame([], SCHEMA).schema, f"{root}/sink", f"{root}/ck").awaitTermination()
        assert spark.conf.get(partitions) == "40"
    assert spark.conf.get(partitions) == before
    parts = [name for name in os.listdir(local_path(f"{root}/ck/state/0")) if name.isdigit()]
    assert len(parts) == S.STATE_PARTS


def test_harmonizing_stream_holds_only_rows_in_scope(spark, sf0001, monkeypatch):
    root, tables, held = work_dir(spark, "test_held_rows"), Tables(spark, sf0001), []
    kind = type(tables.features)
    persist = kind.persist
    monkeypatch.setattr(kind, "persist", lambda rows, *level: held.append(rows.count()) or persist(rows, *level))
    features = tables.features
    features.write.parquet(f"{root}/src/d=1")
    S.start_harmonize_long(spark, f"{root}/src", features.schema, tables.lookup, f"{root}/sink", f"{root}/ck").awaitTermination()
    assert held == [filter_scope(features).count()] and held[0] < features.count()
