"""Fifteen families of continuous distributions, each with free location and scale parameters.

A *fit* is a row with the columns ``family``, ``loc``, ``scale``, ``shapes`` and ``log_norm``. Its log
density at x is ``log_norm`` plus the family's kernel at z = (x - loc) / scale. A negative scale
mirrors the distribution.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promotide.functions.normal import (
    LOG_SQRT_2PI,
    NUMPY,
    SPARK,
    MathBackend,
    Values,
    normal_log_cdf,
)
from promotide.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

FIT_COLUMNS = ["family", "loc", "scale", "shapes", "log_norm"]

_REAL = (-math.inf, math.inf)
_POSITIVE = (0.0, math.inf)
_UNIT = (0.0, 1.0)
# Constrain shape parameters to keep the density bounded; otherwise a free location makes the likelihood infinite.
_SHAPE_RANGE_FROM_ONE = (1.0, 1e6)


class Family(NamedTuple):
    """A distribution family in standard form, with log density ``kernel(backend, z, *shapes) + constant(*shapes)``.

    ``typical(*shapes)`` approximates the median of z and guides the optimizer. Multimodal likelihoods need
    more optimizer runs (``searches``). ``restrict`` enforces constraints beyond the shape parameter bounds.
    """

    support: tuple[float, float]
    shape_ranges: Sequence[tuple[float, float]]
    kernel: Callable
    constant: Callable
    typical: Callable
    searches: int = 3
    may_mirror: bool = False
    restrict: Callable = lambda *shapes: shapes


def _log_gamma(x: np.ndarray) -> np.ndarray:
    return np.reshape([math.lgamma(value) for value in np.ravel(x)], np.shape(x))


def _log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _log_gamma(a) + _log_gamma(b) - _log_gamma(a + b)


def _log1p_exp(backend: MathBackend, x: Values) -> Values:
    return (x + backend.abs(x)) / 2 + backend.log1p(backend.exp(-backend.abs(x)))


_GAMMA = Family(
    support=_POSITIVE,
    shape_ranges=[_SHAPE_RANGE_FROM_ONE],
    kernel=lambda backend, z, a: (a - 1) * backend.log(z) - z,
    constant=lambda a: -_log_gamma(a),
    typical=lambda a: a,
)

FAMILIES = {
    "norm": Family(
        _REAL,
        [],
        kernel=lambda _, z: -z * z / 2,
        constant=lambda: -LOG_SQRT_2PI,
        typical=lambda: 0.0,
    ),
    "expon": Family(
        _POSITIVE, [], kernel=lambda _, z: -z, constant=lambda: 0.0, typical=lambda: 1.0
    ),
    "pareto": Family(
        support=(1.0, math.inf),
        shape_ranges=[(0.05, 1e5)],
        kernel=lambda backend, z, b: -(b + 1) * backend.log(z),
        constant=np.log,
        typical=lambda b: 2 ** (1 / b),
    ),
    "t": Family(
        support=_REAL,
        shape_ranges=[_SHAPE_RANGE_FROM_ONE],
        kernel=lambda backend, z, df: -(df + 1) / 2 * backend.log1p(z * z / df),
        constant=lambda df: -_log_beta(df / 2, np.array(0.5)) - np.log(df) / 2,
        typical=lambda df: 0.0,
    ),
    "gamma": _GAMMA,
    "lognorm": Family(
        support=_POSITIVE,
        shape_ranges=[(0.001, 3.0)],
        kernel=lambda backend, z, s: -((backend.log(z) / s) ** 2) / 2 - backend.log(z),
        constant=lambda s: -np.log(s) - LOG_SQRT_2PI,
        typical=lambda s: 1.0,
    ),
    "beta": Family(
        support=_UNIT,
        shape_ranges=[_SHAPE_RANGE_FROM_ONE, _SHAPE_RANGE_FROM_ONE],
        kernel=lambda backend, z, a, b: (a - 1) * backend.log(z)
        + (b - 1) * backend.log1p(-z),
        constant=lambda a, b: -_log_beta(a, b),
        typical=lambda a, b: a / (a + b),
        searches=4,
    ),
    "loggamma": Family(
        support=_REAL,
        shape_ranges=[(0.001, 1e4)],
        kernel=lambda backend, z, c: c * z - backend.exp(z),
        constant=lambda c: -_log_gamma(c),
        typical=lambda c: np.log(c + 0.5) - 1 / c,
    ),
    "exponnorm": Family(
        support=_REAL,
        shape_ranges=[(0.01, 1e4)],
        kernel=lambda backend, z, k: normal_log_cdf(z - 1 / k, backend) - z / k,
        constant=lambda k: 1 / (2 * k * k) - np.log(k),
        typical=lambda k: k,
    ),
    "pearson3": _GAMMA._replace(may_mirror=True),
    "alpha": Family(
        support=_POSITIVE,
        shape_ranges=[(0.001, 300.0)],
        kernel=lambda backend, z, a: -2 * backend.log(z) - (a - z**-1) ** 2 / 2,
        constant=lambda a: -normal_log_cdf(a, NUMPY) - LOG_SQRT_2PI,
        typical=lambda a: 1 / (a + 0.5),
    ),
    "burr": Family(
        support=_POSITIVE,
        shape_ranges=[(0.05, 1e5), (1e-5, 1e4)],
        kernel=lambda backend, z, c, d: -(c + 1) * backend.log(z)
        - (d + 1) * _log1p_exp(backend, -c * backend.log(z)),
        constant=lambda c, d: np.log(c * d),
        typical=lambda c, d: 2 ** (-1 / (c * d)) * (1 - 2 ** (-1 / d)) ** (-1 / c),
        searches=9,
        restrict=lambda c, d: (c, np.maximum(d, (1 + 1e-9) / c)),
    ),
    "betaprime": Family(
        support=_POSITIVE,
        shape_ranges=[_SHAPE_RANGE_FROM_ONE, (0.05, 1e6)],
        kernel=lambda backend, z, a, b: (a - 1) * backend.log(z)
        - (a + b) * backend.log1p(z),
        constant=lambda a, b: -_log_beta(a, b),
        typical=lambda a, b: a / b,
    ),
    "chi": Family(
        support=_POSITIVE,
        shape_ranges=[_SHAPE_RANGE_FROM_ONE],
        kernel=lambda backend, z, df: (df - 1) * backend.log(z) - z * z / 2,
        constant=lambda df: (1 - df / 2) * math.log(2) - _log_gamma(df / 2),
        typical=np.sqrt,
    ),
    "chi2": Family(
        support=_POSITIVE,
        shape_ranges=[(2.0, 2e6)],
        kernel=lambda backend, z, df: (df / 2 - 1) * backend.log(z) - z / 2,
        constant=lambda df: -df / 2 * math.log(2) - _log_gamma(df / 2),
        typical=lambda df: df,
    ),
}


def validate_families(names: Sequence[str]) -> None:
    """Raise ``ValueError`` if any name is not a supported distribution family."""
    unknown = [name for name in names if name not in FAMILIES]
    if unknown:
        raise ValueError(
            f"Unknown distribution families {unknown}; choose among {', '.join(FAMILIES)}"
        )


def with_log_density(
    fits_df: DataFrame, value_col: str, families: Sequence[str]
) -> DataFrame:
    """Add the ``log_density`` of each row's fit at ``value_col``, or negative infinity outside its support."""
    z = F.col("_z")
    kernel = F.lit(None).cast("double")
    for name in families:
        family = FAMILIES[name]
        shapes = [F.col("shapes")[index] for index in range(len(family.shape_ranges))]
        condition = (F.col("family") == name) & z.between(*family.support)
        kernel = F.when(condition, family.kernel(SPARK, z, *shapes)).otherwise(kernel)
    return (
        fits_df.withColumn("_z", F.expr(f"try_divide({value_col} - loc, scale)"))
        .withColumn(
            "log_density", F.coalesce(F.col("log_norm") + kernel, F.lit(-math.inf))
        )
        .drop("_z")
    )
