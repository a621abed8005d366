"""Per-group histograms and Gaussian kernel density estimates."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promotide.functions.normal import normal_log_pdf
from promotide.operators.errors import share_within
from promotide.operators.joins import GroupSummary

# Binning resolution and kernel truncation radius. Together they keep the approximation error
# within 0.07% of the peak exact density on the grid.
_CELLS_PER_BANDWIDTH = 128
_KERNEL_RADIUS_BANDWIDTHS = 9


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, bins: float | Sequence[float]
) -> DataFrame:
    """Return ``bin_start``, ``n`` and ``density`` for each group's non-empty bins.

    ``bins`` is a bin width or a list of ascending edges. Bins are left-closed and right-open. With
    explicit edges, the last bin is also right-closed and out-of-range values are excluded.
    """
    x = F.col(value_col)
    if isinstance(bins, Sequence):
        intervals = list(pairwise(bins))[::-1]
        is_included = x.between(bins[0], bins[-1])
        start = F.coalesce(*[F.when(x >= low, low) for low, _ in intervals])
        width = F.coalesce(
            *[F.when(F.col("bin_start") == low, high - low) for low, high in intervals]
        )
    else:
        is_included = x.isNotNull()
        start = F.floor(x / bins) * bins
        width = F.lit(bins)
    return (
        df.where(is_included)
        .groupBy(*keys, start.alias("bin_start"))
        .agg(F.count("*").alias("n"))
        .withColumn("density", share_within("n", keys) / width)
    )


def kernel_density(
    df: DataFrame, keys: Sequence[str], value_col: str, num_points: int
) -> DataFrame:
    """Estimate each group's density at ``num_points`` evenly spaced grid points in [min, max).

    The bandwidth follows Scott's rule. Groups with fewer than two distinct values are omitted.
    ``df`` is scanned twice; after the second scan, cost scales with grid size rather than row count.
    """
    values_df = df.where(F.col(value_col).isNotNull()).select(
        *keys, F.col(value_col).alias("value")
    )
    grid_summary = GroupSummary(
        values_df.groupBy(*keys)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("stddev_samp(value) * pow(count(*), -0.2) AS bandwidth"),
            F.expr("min(value) AS low"),
            F.expr("max(value) - min(value) AS extent"),
        )
        .where("extent > 0"),
        keys,
    )
    grid_cols = [*keys, "n", "bandwidth", "low", "extent"]
    x = F.expr(f"low + point * extent / {num_points}")

    def build_index_expr(offset_bandwidths: int) -> str:
        return f"int((centre + {offset_bandwidths} * bandwidth - low) / extent * {num_points})"

    first_index = f"greatest({build_index_expr(-_KERNEL_RADIUS_BANDWIDTHS)}, 0)"
    last_index = (
        f"least({build_index_expr(_KERNEL_RADIUS_BANDWIDTHS)}, {num_points - 1})"
    )
    kernel = F.exp(normal_log_pdf((x - F.col("centre")) / F.col("bandwidth")))
    contributions_df = (
        grid_summary.attach(values_df)
        .groupBy(
            *grid_cols,
            F.expr(
                f"floor((value - low) / bandwidth * {_CELLS_PER_BANDWIDTH}) AS cell"
            ),
        )
        .agg(F.count("*").alias("weight"), F.avg("value").alias("centre"))
        .withColumn("point", F.expr(f"explode(sequence({first_index}, {last_index}))"))
        .select(*grid_cols, "point", (F.col("weight") * kernel).alias("mass"))
    )
    grid_df = grid_summary.rows.selectExpr(
        *grid_cols, f"explode(sequence(0, {num_points - 1})) AS point", "0D AS mass"
    )
    return (
        contributions_df.unionByName(grid_df)
        .groupBy(*grid_cols, "point")
        .agg(F.expr("sum(mass) / (n * bandwidth) AS density"))
        .select(*keys, "point", "n", "bandwidth", x.alias("x"), "density")
    )
