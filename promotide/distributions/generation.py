"""Generate synthetic samples and density curves from fitted distributions."""

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promotide.distributions.families import FAMILIES, with_log_density
from promotide.functions.hashing import seeded_uniform
from promotide.functions.normal import NUMPY
from promotide.operators.sampling import explode_into_blocks, replicate_rows
from promotide.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_INTEGRATION_STEPS = 100_000
# Grid intervals with less than e^-30 times the peak interval mass are trimmed from the refined grid.
_NEGLIGIBLE_LOG_MASS = -30
_TABLES_PER_TASK = 64


def _map_to_support(t: np.ndarray, support: tuple[float, float]) -> np.ndarray:
    """Map the real line onto the support, with exponential spacing near the bounds and in the tails."""
    lower, upper = support
    if math.isfinite(upper):
        return lower + (upper - lower) / (1 + np.exp(-t))
    return lower + np.exp(t) if math.isfinite(lower) else np.sinh(t)


def _build_cdf_table(name: str, *shapes: float) -> tuple[np.ndarray, np.ndarray]:
    """Tabulate the standardized CDF by numerical integration, refining the grid where the mass is non-negligible."""
    family = FAMILIES[name]
    grid_bounds = (-30.0, 30.0)
    for _ in range(2):
        t = np.linspace(*grid_bounds, _INTEGRATION_STEPS + 1)
        z = _map_to_support(t, family.support)
        midpoints = _map_to_support((t[1:] + t[:-1]) / 2, family.support)
        with np.errstate(all="ignore"):
            log_mass = family.kernel(NUMPY, midpoints, *shapes) + np.log(np.diff(z))
        log_mass = np.nan_to_num(log_mass - np.nanmax(log_mass), nan=-np.inf)
        significant_idx = np.flatnonzero(log_mass > _NEGLIGIBLE_LOG_MASS)
        grid_bounds = (
            t[max(significant_idx[0] - 1, 0)],
            t[min(significant_idx[-1] + 2, _INTEGRATION_STEPS)],
        )
    cumulative_mass = np.concatenate([[0.0], np.cumsum(np.exp(log_mass))])
    return cumulative_mass / cumulative_mass[-1], z


def fitted_quantiles(probabilities: Column) -> Column:
    """Return the quantiles of each row's fit for an array of probabilities. CDF tables are cached per task."""

    @F.pandas_udf("array<double>")
    def inverse_cdf_udf(
        batches: Iterator[tuple[pd.Series, ...]],
    ) -> Iterator[pd.Series]:
        get_cdf_table = lru_cache(_TABLES_PER_TASK)(_build_cdf_table)
        for batch in batches:
            yield pd.Series(
                loc
                + scale
                * np.interp(
                    probs if scale > 0 else 1 - probs, *get_cdf_table(name, *shapes)
                )
                for name, loc, scale, shapes, probs in zip(*batch, strict=True)
            )

    return inverse_cdf_udf("family", "loc", "scale", "shapes", probabilities)


def sample_from_fits(
    fits_df: DataFrame, keys: Sequence[str], num_draws: int, seed: int
) -> DataFrame:
    """Sample from each fit, one row per ``draw``. A draw's ``value`` depends only on the fit, its keys and the seed."""
    probs = F.transform(
        F.sequence("block_first", "block_last"),
        lambda draw: seeded_uniform(seed, *keys, draw),
    )
    return (
        explode_into_blocks(fits_df, num_draws, first=1)
        .withColumn("values", fitted_quantiles(probs))
        .select("*", F.posexplode_outer("values").alias("offset", "value"))
        .select(*fits_df.columns, F.expr("block_first + offset AS draw"), "value")
    )


def compute_density_curves(
    fits_df: DataFrame, families: Sequence[str], points: int, tail: float = 0.01
) -> DataFrame:
    """Evaluate each fit's ``density`` at evenly spaced ``x`` between its ``tail`` and ``1 - tail`` quantiles."""
    if points < 2:
        raise ValueError(f"A curve needs at least two points, not {points}")
    bounds_df = fits_df.withColumn("ends", fitted_quantiles(F.lit([tail, 1 - tail])))
    grid_df = replicate_rows(bounds_df, "point", points, first=0).withColumn(
        "x", F.expr(f"ends[0] + (ends[1] - ends[0]) * point / {points - 1}")
    )
    return with_log_density(grid_df, "x", families).select(
        *fits_df.columns, "point", "x", F.exp("log_density").alias("density")
    )
