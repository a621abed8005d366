"""Maximum likelihood estimation for many samples in parallel. A sample is the ``value`` column of one group."""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promotide.distributions.families import (
    FAMILIES,
    FIT_COLUMNS,
    Family,
    validate_families,
    with_log_density,
)
from promotide.functions.normal import LOG_SQRT_2PI, NUMPY
from promotide.operators.joins import GroupSummary
from promotide.operators.quantiles import value_counts
from promotide.sources.workspace import checkpoint
from promotide.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_DISTINCT_VALUES = 20

# A bin's width is 5% of its distance to the nearest of the minimum, mean and maximum, down to 1e-12 of
# the range. This gives at most 4 * 20 * ln(1e12), about 2,200 bins, regardless of sample size.
_BINS_PER_LOG_UNIT = 20
_MIN_BIN_WIDTH = 1e-12
_SAMPLE_STATS_COLUMNS = ["n", "low", "high"]

# Search bounds, relative to the standard deviation. The log-scale coordinate sets the gap between a finite lower
# support bound and the sample minimum, or else the scale itself. The shift offsets the typical value from the mean.
_LOG_SCALE_BOUNDS = (-16.0, 8.0)
_SHIFT_BOUNDS = (-12.0, 12.0)

# Successive optimizer runs are initialized within these distances of the origin, where common shape values lie.
_START_RADII = (2.0, 5.0, math.inf)
_POPULATION_SIZE = 40
_MAX_GENERATIONS = 300
_LOSS_TOLERANCE = 1e-8

# Closed-form estimates from sample moments: loc, scale, shape, log_norm and the mean kernel.
_CLOSED_FORMS = {
    "norm": ("mean", "sd", "NULL", f"-ln(sd) - {LOG_SQRT_2PI}D", "-0.5D"),
    "expon": ("low", "mean - low", "NULL", "-ln(mean - low)", "-1D"),
    "lognorm": (
        "0D",
        "exp(log_mean)",
        "log_sd",
        f"-ln(log_sd) - log_mean - {LOG_SQRT_2PI}D",
        "-0.5D",
    ),
    "pareto": (
        "0D",
        "low",
        "try_divide(1, log_excess)",
        "-ln(log_excess * low)",
        "-1 - log_excess",
    ),
}
CLOSED_FORM_FAMILIES = list(_CLOSED_FORMS)


def fit_closed_form(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit the four closed-form families in one pass to each positive sample with at least two distinct values.

    Lognormal and Pareto fix the location at 0. The output also includes ``n``, ``low``, ``high`` and ``nll``.
    """
    stack_args = ", ".join(
        f"'{name}', {', '.join(exprs)}" for name, exprs in _CLOSED_FORMS.items()
    )
    return (
        values.groupBy(*keys)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr("avg(value) AS mean"),
            F.expr("stddev_pop(value) AS sd"),
            F.expr("avg(ln(value)) AS log_mean"),
            F.expr("stddev_pop(ln(value)) AS log_sd"),
            F.expr("avg(ln(value)) - ln(min(value)) AS log_excess"),
        )
        .where("low < high")
        .selectExpr(
            "*",
            f"stack({len(_CLOSED_FORMS)}, {stack_args}) AS (family, loc, scale, shape, log_norm, kernel)",
        )
        .withColumns(
            {
                "shapes": F.expr("array_compact(array(shape))"),
                "nll": F.expr("-n * (log_norm + kernel)"),
            }
        )
        .select(*keys, *FIT_COLUMNS, "n", "low", "high", "nll")
    )


def _minimise(
    loss_fn: Callable[[np.ndarray], np.ndarray], bounds: np.ndarray, run_index: int
) -> np.ndarray:
    """Run bounded differential evolution (Storn and Price, 1997); ``loss_fn`` takes one candidate per row."""
    rng = np.random.default_rng(run_index)
    radius = _START_RADII[run_index % len(_START_RADII)]
    lower, upper = bounds.T
    population = rng.uniform(
        *np.clip(bounds.T, -radius, radius), (_POPULATION_SIZE, len(bounds))
    )
    losses = loss_fn(population)
    for _ in range(_MAX_GENERATIONS):
        elites = population[
            rng.choice(np.argsort(losses)[: _POPULATION_SIZE // 4], _POPULATION_SIZE)
        ]
        difference = rng.permutation(population) - rng.permutation(population)
        trials = population + rng.uniform(0.4, 1.0, (_POPULATION_SIZE, 1)) * (
            elites - population + difference
        )
        trials = np.clip(trials, (population + lower) / 2, (population + upper) / 2)
        trial_losses = loss_fn(trials)
        accepted = trial_losses <= losses
        population[accepted], losses[accepted] = (
            trials[accepted],
            trial_losses[accepted],
        )
        # Check convergence on the best half only, since a few candidates may be stuck in a worse local minimum.
        if np.median(losses) - losses.min() < _LOSS_TOLERANCE:
            break
    return population[losses.argmin()]


def _fit_weighted_points(
    family: Family, x: np.ndarray, weights: np.ndarray
) -> tuple[float, dict]:
    """Fit a family to weighted points; return the mean negative log-likelihood and the fitted parameters."""
    (lower, upper), mean = family.support, weights @ x
    sd = math.sqrt(weights @ (x - mean) ** 2)

    def decode_params(
        candidates: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, Sequence[np.ndarray], np.ndarray]:
        """Map search coordinates to distribution parameters whose support covers all points.

        The family's typical value is anchored to the sample mean, so changing a shape parameter doesn't move
        the distribution away from the data. Without this, the likelihood surface is a narrow ridge.
        """
        log_spread, shift, *log_shapes = candidates.T[:, :, None]
        shapes = family.restrict(*map(np.exp, log_shapes))
        spread = sd * np.exp(log_spread)
        typical = family.typical(*shapes)
        if math.isfinite(lower):
            boundary = x.min() - spread
            scale = (
                (mean - boundary)
                / (typical - lower)
                * np.exp(shift * np.minimum(sd / (mean - boundary), 1))
            )
            scale = np.maximum(
                scale,
                (x.max() - boundary + sd * math.exp(_LOG_SCALE_BOUNDS[0]))
                / (upper - lower),
            )
            loc = boundary - lower * scale
        else:
            scale = spread
            loc = mean + shift * sd - typical * spread
        return loc, scale, shapes, family.constant(*shapes) - np.log(scale)

    def mean_nll(candidates: np.ndarray) -> np.ndarray:
        loc, scale, shapes, log_norm = decode_params(candidates)
        losses = -(
            log_norm[:, 0]
            + (family.kernel(NUMPY, (x - loc) / scale, *shapes) * weights).sum(axis=1)
        )
        return np.where(np.isfinite(losses), losses, np.inf)

    bounds = np.array([_LOG_SCALE_BOUNDS, _SHIFT_BOUNDS, *np.log(family.shape_ranges)])
    with np.errstate(all="ignore"):
        solutions = np.array(
            [
                _minimise(mean_nll, bounds, run_index)
                for run_index in range(family.searches)
            ]
        )
        best = solutions[[mean_nll(solutions).argmin()]]
        loc, scale, shapes, log_norm = decode_params(best)
        fit = {"loc": loc.item(), "scale": scale.item(), "log_norm": log_norm.item()}
        return mean_nll(best).item(), {
            **fit,
            "shapes": [shape.item() for shape in shapes],
        }


def _fit_binned_sample(family_name: str, bins_pdf: pd.DataFrame) -> dict:
    """Fit one family to a binned sample, treating each bin as a weighted point at its mean."""
    family = FAMILIES[family_name]
    bins_pdf = bins_pdf.sort_values("centre")
    x = bins_pdf["centre"].to_numpy()
    weights = (bins_pdf["weight"] / bins_pdf["weight"].sum()).to_numpy()
    loss, fit = _fit_weighted_points(family, x, weights)
    if family.may_mirror:
        mirrored_loss, mirrored_fit = _fit_weighted_points(family, -x, weights)
        if mirrored_loss < loss:
            return {
                **mirrored_fit,
                "loc": -mirrored_fit["loc"],
                "scale": -mirrored_fit["scale"],
            }
    return fit


class Samples:
    """Per-group value counts used to fit distributions and evaluate goodness of fit."""

    def __init__(self, values: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.counts = checkpoint(value_counts(values, keys))

    def fit(self, families: Sequence[str]) -> DataFrame:
        """Fit each family, with free location and scale, to each sample with enough distinct values.

        Spark aggregates each sample into a bounded number of bins, narrowest where densities are steepest, and
        a task optimizes the parameters on those bins. The output also includes ``n``, ``low`` and ``high``.
        """
        validate_families(families)
        bins_df = self._cells().withColumn("family", F.explode(F.lit(list(families))))
        keys = [*self.keys, *_SAMPLE_STATS_COLUMNS, "family"]

        def fit_group(key: tuple, bins_pdf: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame(
                [
                    {
                        **dict(zip(keys, key, strict=True)),
                        **_fit_binned_sample(key[-1], bins_pdf),
                    }
                ]
            )

        params_ddl = "loc double, scale double, shapes array<double>, log_norm double"
        schema = f"{bins_df.select(*keys).schema.toDDL()}, {params_ddl}"
        # The data is small but fitting is CPU-bound; an explicit partition count prevents coalescing into one task.
        num_partitions = bins_df.sparkSession.sparkContext.defaultParallelism
        return checkpoint(
            bins_df.repartition(num_partitions, *keys)
            .groupBy(*keys)
            .applyInPandas(fit_group, schema)
        )

    def with_nll(self, fits_df: DataFrame, families: Sequence[str]) -> DataFrame:
        """Add each fit's negative log-likelihood ``nll``, summed over all values in its sample."""
        densities_df = with_log_density(
            GroupSummary(fits_df, self.keys).attach(self.counts), "value", families
        )
        return densities_df.groupBy(*fits_df.columns).agg(
            F.expr("-sum(weight * log_density) AS nll")
        )

    def with_rss(
        self, fits_df: DataFrame, families: Sequence[str], bins: int
    ) -> DataFrame:
        """Add ``rss``, the residual sum of squares between the fit and the density histogram at the bin centres."""
        ranges = GroupSummary(
            fits_df.select(*self.keys, "low", "high").distinct(), self.keys
        )
        bin_index_sql = f"least(int(floor({bins} * (value - low) / (high - low) + 1e-9)), {bins - 1})"
        histogram_df = (
            ranges.attach(self.counts)
            .groupBy(*self.keys, F.expr(f"{bin_index_sql} AS bin"))
            .agg(F.sum("weight").alias("weight"))
        )
        all_bins_df = (
            fits_df.selectExpr(
                "*",
                f"explode(sequence(0, {bins - 1})) AS bin",
                f"(high - low) / {bins} AS bin_width",
            )
            .join(histogram_df, [*self.keys, "bin"], "left")
            .withColumn("centre", F.expr("low + (bin + 0.5D) * bin_width"))
        )
        return (
            with_log_density(all_bins_df, "centre", families)
            .groupBy(*fits_df.columns)
            .agg(
                F.expr(
                    "sum(pow(coalesce(weight, 0) / (n * bin_width) - exp(log_density), 2)) AS rss"
                )
            )
        )

    def _cells(self) -> DataFrame:
        """Aggregate each sample into bins with a ``weight`` and ``centre``; the min and max get their own bins."""
        stats_df = self.counts.groupBy(*self.keys).agg(
            F.expr("sum(weight) AS n"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr("sum(weight * value) / sum(weight) AS mean"),
            F.expr("count(*) AS n_distinct"),
        )
        anchor_sql = "CASE WHEN 2 * value < low + mean THEN low WHEN 2 * value > mean + high THEN high ELSE mean END"
        bin_sql = f"floor({_BINS_PER_LOG_UNIT} * ln(greatest(abs(value - anchor) / (high - low), {_MIN_BIN_WIDTH})))"
        # Decimal sums are order-independent, so the optimizer gets identical bins on every run.
        offset_sql = "double(sum(cast(weight * (value - low) / (high - low) AS decimal(38, 18)))) / sum(weight)"
        return (
            GroupSummary(
                stats_df.where(F.col("n_distinct") >= MIN_DISTINCT_VALUES), self.keys
            )
            .attach(self.counts)
            .withColumn("anchor", F.expr(anchor_sql))
            .groupBy(
                *self.keys,
                *_SAMPLE_STATS_COLUMNS,
                "anchor",
                F.expr("sign(value - anchor)"),
                F.expr(bin_sql),
            )
            .agg(
                F.expr("sum(weight) AS weight"),
                F.expr(
                    f"least(greatest(low + (high - low) * {offset_sql}, min(value)), max(value)) AS centre"
                ),
            )
            .select(*self.keys, *_SAMPLE_STATS_COLUMNS, "centre", "weight")
        )
