"""Log-normal levels from measured and censored values together, by maximum likelihood.

A censored value lies anywhere at or below its limit.  Each group's likelihood
has one maximum, found by Newton steps.  Every step is one pass over the counted
limits: tasks sum up the derivatives and only a row for each group goes on, so no
group has to fit into one task.  Groups leave the iteration as they settle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coastharm.functions.normal import log_cdf_and_ratio
from coastharm.operators.stats import join_groups
from coastharm.session import ship_package, work_dir

#: A group is settled when its next step, which is the last, is smaller than this in standard deviations.
#: Each step about squares the distance left.
SETTLED = 1e-7
#: Where a group stands (theta = mean / sd and eta = 1 / sd), its likelihood there, and the step it tries next.
STATE = {"theta": 0.0, "eta": 1.0, "likelihood": float("-inf"), "d_theta": 0.0, "d_eta": 0.0, "settled": False}
SUMS = ["s_log", "s_ratio", "s_ratio_x", "s_bend", "s_bend_x", "s_bend_xx"]


def limit_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each counted limit adds to the likelihood and its derivatives at the tried point."""
    for rows in batches:
        x, many = rows["x"].to_numpy(), rows["many"].to_numpy()
        theta, eta = rows["theta"] + rows["d_theta"], rows["eta"] + rows["d_eta"]
        at = (eta * x - theta).to_numpy()
        log_cdf, ratio = log_cdf_and_ratio(at)
        bend = ratio * (at + ratio)
        terms = [log_cdf, ratio, ratio * x, bend, bend * x, bend * x * x]
        yield rows.drop(columns=["x", "many"]).assign(**{name: many * term for name, term in zip(SUMS, terms, strict=True)})


def newton_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Accept each group's tried point and plan a new step, or halve a step that went too far.

    Measured values are standardised, so their sum is 0 and that of their squares is their number.
    """
    for rows in batches:
        s = {name: (rows[name] / rows["measured"]).to_numpy() for name in SUMS}
        old = {name: rows[name].to_numpy() for name in STATE}
        theta, eta = old["theta"] + old["d_theta"], old["eta"] + old["d_eta"]
        likelihood = np.log(eta) - 0.5 * (eta**2 + theta**2) + s["s_log"]
        better = likelihood >= old["likelihood"] - 1e-13 * np.abs(likelihood)

        up_theta, up_eta = -theta - s["s_ratio"], 1 / eta - eta + s["s_ratio_x"]
        tt, te, ee = 1 + s["s_bend"], -s["s_bend_x"], 1 + eta**-2 + s["s_bend_xx"]
        det = tt * ee - te * te
        d_theta, d_eta = (ee * up_theta - te * up_eta) / det, (tt * up_eta - te * up_theta) / det
        shorter = np.minimum(1.0, 0.9 * eta / np.maximum(-d_eta, 1e-300))  # eta stays above zero

        new = {
            "theta": np.where(better, theta, old["theta"]),
            "eta": np.where(better, eta, old["eta"]),
            "likelihood": np.where(better, likelihood, old["likelihood"]),
            "d_theta": np.where(better, shorter * d_theta, old["d_theta"] / 2),
            "d_eta": np.where(better, shorter * d_eta, old["d_eta"] / 2),
        }
        new["settled"] = np.hypot(new["d_theta"], new["d_eta"]) < SETTLED * new["eta"]
        yield rows.drop(columns=SUMS).assign(**new)


def fit_censored(limits: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``groups`` with theta and eta of the standardised values.

    ``limits`` has ``x``, a standardised limit, and ``many``, how often it occurs;
    ``groups`` has ``measured``, the number of measured values.
    """
    spark = limits.sparkSession
    ship_package(spark)
    state = groups.select(*keys, "measured").withColumns({name: F.lit(value) for name, value in STATE.items()})
    names = state.columns
    schema = ", ".join(f"`{name}` {kind}" for name, kind in state.dtypes)
    with_sums = schema + "".join(f", {name} double" for name in SUMS)
    rest = [name for name in names if name not in keys]
    found = []
    while not found or not state.isEmpty():
        terms = join_groups(limits, state, keys).select(*names, "x", "many").mapInPandas(limit_terms, with_sums)
        summed = terms.groupBy(*keys).agg(*[F.first(name).alias(name) for name in rest], *[F.sum(name).alias(name) for name in SUMS])
        folder = work_dir(spark, "censored_fit")
        summed.mapInPandas(newton_steps, schema).write.parquet(folder)
        step = spark.read.schema(state.schema).parquet(folder)
        found.append(step.where("settled"))
        state = step.where("not settled")
    return reduce(DataFrame.unionByName, found).select(
        *keys, (F.col("theta") + F.col("d_theta")).alias("theta"), (F.col("eta") + F.col("d_eta")).alias("eta")
    )


def censored_levels(rows: DataFrame, keys: Sequence[str], value: str = "value", censored: str = "is_censored") -> DataFrame:
    """Geometric mean and standard deviation of each group with two different measured values or more.

    ``rows`` have finite values above zero; NULL keys form groups of their own.
    """
    keys = list(keys)
    logs = rows.select(*keys, F.log(value).alias("x"), F.col(censored).alias("below"))
    measured = F.when(~F.col("below"), F.col("x"))
    groups = (
        logs.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if("below").alias("censored"),
            F.count(measured).alias("measured"),
            F.avg(measured).alias("center"),
            F.stddev_pop(measured).alias("spread"),
            F.min(measured).alias("least"),
            F.max(measured).alias("greatest"),
        )
        .where("least < greatest")
    )
    folder = work_dir(rows.sparkSession, "censored_groups")
    groups.write.parquet(f"{folder}/groups")
    groups = rows.sparkSession.read.schema(groups.schema).parquet(f"{folder}/groups")
    counted = logs.where("below").groupBy(*keys, "x").agg(F.count(F.lit(1)).alias("many"))
    standard = ((F.col("x") - F.col("center")) / F.col("spread")).alias("x")
    limits = join_groups(counted, groups.select(*keys, "center", "spread"), keys).select(*keys, standard, "many")
    limits.write.parquet(f"{folder}/limits")
    limits = rows.sparkSession.read.schema(limits.schema).parquet(f"{folder}/limits")

    fitted = join_groups(groups, fit_censored(limits, groups.where("censored > 0"), keys), keys)
    plain = groups.where("censored = 0").withColumns({"theta": F.lit(0.0), "eta": F.lit(1.0)})
    return fitted.unionByName(plain).select(
        *keys,
        "n",
        "censored",
        F.exp(F.col("center") + F.col("spread") * F.col("theta") / F.col("eta")).alias("geometric_mean"),
        F.exp(F.col("spread") / F.col("eta")).alias("geometric_sd"),
    )
