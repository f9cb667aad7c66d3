"""The standard normal distribution, which Spark has no functions for, on Arrow batches."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Below this, the distribution function is too small for a double and a series takes over.
FAR_TAIL = -35.0

_erfc = np.vectorize(math.erfc, otypes=[float])


def log_cdf_and_ratio(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log P(Z <= x) and density(x) / P(Z <= x), precise in both tails."""
    log_density = -0.5 * x * x - 0.5 * math.log(2 * math.pi)
    near = np.maximum(x, FAR_TAIL)
    log_cdf = np.log(0.5 * _erfc(-near / math.sqrt(2)))
    t = np.minimum(x, FAR_TAIL) ** -2.0
    log_series = np.log(1 - t + 3 * t**2 - 15 * t**3 + 105 * t**4) - np.log(-np.minimum(x, FAR_TAIL))
    log_cdf = np.where(x < FAR_TAIL, log_density + log_series, log_cdf)
    return log_cdf, np.exp(log_density - log_cdf)


def two_sided_p(z: Column | str) -> Column:
    """Probability that a standard normal value lies at least as far from zero as ``z``."""

    @F.pandas_udf("double")
    def tail(values: pd.Series) -> pd.Series:
        return values.map(lambda v: math.erfc(abs(v) / math.sqrt(2)))

    return tail(z)
