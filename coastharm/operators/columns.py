"""Projection operators: renaming, ranges, constants, pruning, schema conformance."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str):
    return F.col(quote(name))


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the columns in ``mapping`` (old -> new), renamed, in mapping order."""
    return df.select(*[col(old).alias(new) for old, new in mapping.items()])


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    return df.drop(*list(names))


def resolve_ranges(columns: Sequence[str], spec: Sequence[str | tuple[str, str]]) -> list[str]:
    """Resolve inclusive ``(first, last)`` ranges and single names against ``columns``.

    A column selected twice keeps its first position.  An unknown name or a
    reversed range raises, as it would in the sheet the ranges describe.
    """
    index = {c: i for i, c in enumerate(columns)}
    picked: list[str] = []
    seen: set[str] = set()
    for item in spec:
        if isinstance(item, tuple):
            first, last = item
            if first not in index or last not in index:
                raise KeyError(f"range {first!r}:{last!r} not in columns")
            lo, hi = index[first], index[last]
            if lo > hi:
                raise ValueError(f"range {first!r}:{last!r} is reversed")
            names = list(columns[lo : hi + 1])
        else:
            if item not in index:
                raise KeyError(f"column {item!r} not found")
            names = [item]
        for n in names:
            if n not in seen:
                seen.add(n)
                picked.append(n)
    return picked


def select_column_ranges(df: DataFrame, spec: Sequence[str | tuple[str, str]]) -> DataFrame:
    return df.select(*[col(c) for c in resolve_ranges(df.columns, spec)])


def strip_column_prefix(df: DataFrame, prefix: str = "properties.") -> DataFrame:
    """Remove a leading prefix from column names; a resulting clash raises."""
    names = [c[len(prefix):] if c.startswith(prefix) else c for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError("stripping the prefix makes column names collide")
    return df.toDF(*names)


def add_constant_columns(df: DataFrame, constants: Mapping[str, tuple[object, str]]) -> DataFrame:
    """Add literal columns, ``name -> (value, spark type)``; ``None`` gives a typed NULL."""
    return df.withColumns({n: F.lit(v).cast(t) for n, (v, t) in constants.items()})


def informative_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, bool]:
    """Which columns hold at least one non-NULL, non-NaN value at or above zero.

    One aggregate pass computes a flag per column, so only one row of
    booleans reaches the driver however large the table.  Text columns are
    informative when they hold any non-NULL value.  No rows: all False.
    """
    if not columns:
        return {}
    types = dict(df.dtypes)
    exprs = []
    for i, c in enumerate(columns):
        if types[c] in ("double", "float"):
            ok = col(c).isNotNull() & ~F.isnan(col(c)) & (col(c) >= 0)
        elif types[c] in ("int", "bigint", "smallint", "tinyint") or types[c].startswith("decimal"):
            ok = col(c).isNotNull() & (col(c) >= 0)
        else:
            ok = col(c).isNotNull()
        exprs.append(F.max(ok).alias(f"c{i}"))
    row = df.agg(*exprs).collect()[0]
    return {c: bool(row[f"c{i}"]) for i, c in enumerate(columns)}


def prune_uninformative_columns(df: DataFrame, candidates: Sequence[str] | None = None) -> DataFrame:
    """Drop candidate columns that are empty, or negative in every row."""
    candidates = list(df.columns if candidates is None else candidates)
    keep = informative_columns(df, candidates)
    return df.drop(*[c for c, k in keep.items() if not k])


def conform_schema(df: DataFrame, target: Sequence[tuple[str, str]]) -> DataFrame:
    """Target columns in target order, cast to their types; absent ones as typed NULLs."""
    present = set(df.columns)
    return df.select(
        *[
            (col(name).cast(dtype) if name in present else F.lit(None).cast(dtype)).alias(name)
            for name, dtype in target
        ]
    )


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Append tables by column name, padding absent columns with NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def sort_by(df: DataFrame, key: str, *tiebreakers: str) -> DataFrame:
    """Ascending sort on ``key`` (NULLs last); for output order only."""
    return df.orderBy(F.asc_nulls_last(quote(key)), *[F.asc_nulls_last(quote(t)) for t in tiebreakers])


def nan_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in floating columns, since NaN is not NULL in Spark."""
    types = dict(df.dtypes)
    cols = [c for c in (columns or df.columns) if types[c] in ("double", "float")]
    return df.withColumns({c: F.nanvl(col(c), F.lit(None).cast(types[c])) for c in cols})
