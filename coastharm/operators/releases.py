"""What a newer release of the measurement table changes for those who use the older one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def release_changes(
    earlier: DataFrame | None = None, later: DataFrame | None = None, value: str = "matvardetal", key: str = "feature_id",
    ignored: tuple[str, ...] = ("fetched_at", "contaminant"), both: DataFrame | None = None,
) -> DataFrame:
    """One row per key that two releases hold differently.

    Both have the same columns, one row per key, and ``contaminant``.  ``change`` is
    added, withdrawn or changed, and ``changed_columns`` lists what differs in a
    changed row, in order.  NULL equals NULL, and NaN equals NaN.

    Releases that are already paired are given as ``both`` instead: the key and its
    rows as structs ``old`` and ``new``, NULL where a release lacks it.
    """
    if both is None:
        packed = lambda rows, name: rows.select(key, F.struct(*[c for c in later.columns if c != key]).alias(name))
        both = packed(earlier, "old").join(packed(later, "new"), key, "full")
    fields = sorted(c for c in both.schema["new"].dataType.names if c not in ignored)
    old, new = F.col("old"), F.col("new")
    # Spark's own equality takes NaN as equal to NaN.
    differing = F.array_compact(F.array(*[F.when(~old[c].eqNullSafe(new[c]), F.lit(c)) for c in fields]))
    change = F.when(old.isNull(), "added").when(new.isNull(), "withdrawn").otherwise("changed")
    return (
        both.select(
            key,
            change.alias("change"),
            F.when(old.isNotNull() & new.isNotNull(), differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
            F.when(new.isNotNull(), new["contaminant"]).otherwise(old["contaminant"]).alias("contaminant"),
            old[value].alias("previous_value"),
            new[value].alias("value"),
        )
        .where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
    )
