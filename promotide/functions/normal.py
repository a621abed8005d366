"""Standard normal distribution functions, which neither Spark SQL nor NumPy provides.

Functions take a ``MathBackend``, so one implementation supports both Spark columns and NumPy arrays.
"""

import math
from collections.abc import Callable
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from promotide.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

Values = TypeVar("Values", Column, np.ndarray)

LOG_SQRT_2PI = 0.5 * math.log(2 * math.pi)


class MathBackend(NamedTuple):
    """Element-wise functions available to formulas in addition to Python's operators."""

    abs: Callable
    exp: Callable
    log: Callable
    log1p: Callable
    where: Callable


NUMPY = MathBackend(np.abs, np.exp, np.log, np.log1p, np.where)
SPARK = MathBackend(
    F.abs,
    F.exp,
    F.log,
    F.log1p,
    lambda condition, x, y: F.when(condition, x).otherwise(y),
)


def _fit_tail_polynomial(degree: int = 18) -> list[float]:
    """Return the coefficients of P, highest degree first, in erfc(x) = t * exp(P(2t - 1) - x^2), t = 2 / (2 + x).

    P is smooth for all x >= 0, so a fit to ``math.erfc`` is accurate to eleven digits far into the tail.
    """
    t = 0.54 + 0.46 * np.cos(np.linspace(0, math.pi, 200))
    x = 2 / t - 2
    remainder = np.log([math.erfc(value) for value in x]) + x * x - np.log(t)
    limit_at_infinity = -math.log(2 * math.sqrt(math.pi))
    cheb_coefficients = np.polynomial.chebyshev.chebfit(
        [*(2 * t - 1), -1], [*remainder, limit_at_infinity], degree
    )
    return np.polynomial.chebyshev.cheb2poly(cheb_coefficients)[::-1].tolist()


_TAIL_POLYNOMIAL = _fit_tail_polynomial()


def _log_outer_tail(z: Values, backend: MathBackend) -> Values:
    t = 2 / (2 + backend.abs(z) / math.sqrt(2))
    centred = 2 * t - 1
    remainder = _TAIL_POLYNOMIAL[0]
    for coefficient in _TAIL_POLYNOMIAL[1:]:
        remainder = remainder * centred + coefficient
    return backend.log(t / 2) + remainder - z * z / 2


def normal_cdf(z: Values, backend: MathBackend = SPARK) -> Values:
    """Return the standard normal CDF at ``z``."""
    tail_prob = backend.exp(_log_outer_tail(z, backend))
    return backend.abs(backend.where(z < 0, 0.0, 1.0) - tail_prob)


def normal_log_cdf(z: Values, backend: MathBackend = SPARK) -> Values:
    """Return the log of ``normal_cdf``, avoiding underflow far into the lower tail."""
    log_tail = _log_outer_tail(z, backend)
    return backend.where(z < 0, log_tail, backend.log1p(-backend.exp(log_tail)))


def normal_log_pdf(z: Values) -> Values:
    """Return the standard normal log density at ``z``."""
    return -z * z / 2 - LOG_SQRT_2PI


def normal_crps(z: Values, backend: MathBackend = SPARK) -> Values:
    """Return the continuous ranked probability score (CRPS) of the standard normal for the observation ``z``."""
    return (
        z * (2 * normal_cdf(z, backend) - 1)
        + 2 * backend.exp(normal_log_pdf(z))
        - 1 / math.sqrt(math.pi)
    )
