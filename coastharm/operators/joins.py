"""Join helpers: joins with dimension tables and NULL-matching left joins.

No join carries a hint.  Spark broadcasts a side whose measured bytes are
below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

def null_safe_left_join(left: DataFrame, right: DataFrame, key: str, match_nulls: bool = True) -> DataFrame:
    """Left join on ``key`` where a NULL key matches the right side's NULL key.

    ``right`` must hold at most one row per key (it is an aggregate), so the
    join never multiplies rows.  The null-safe equality stays one equi-join:
    Spark hashes it as (is-null flag, value), and the NULL group, like any
    hot key, is split across tasks by adaptive skew-join handling rather
    than re-running the upstream plan for a separate NULL branch.
    With ``match_nulls=False`` NULL keys match nothing.
    """
    renamed = right.withColumnRenamed(key, "__right_key")
    if match_nulls:
        cond = left[key].eqNullSafe(renamed["__right_key"])
    else:
        cond = left[key] == renamed["__right_key"]
    return left.join(renamed, cond, "left").drop("__right_key")


def left_join_dimension(left: DataFrame, dim: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join a small dimension table on exact, non-NULL keys."""
    return left.join(dim, on=list(keys), how="left")


def inner_join_dimension(left: DataFrame, dim: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join a small dimension table (a left join followed by dropping misses)."""
    return left.join(dim, on=list(keys), how="inner")
