"""Survival function of Student's t-distribution, which Spark SQL does not provide."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CONTINUED_FRACTION_TERMS = 300
# Shift the argument so that Stirling's series is accurate to double precision; the gamma recurrence undoes the shift.
_STIRLING_SHIFT = 30
# Cap the degrees of freedom: beyond this, rounding error outweighs the change in tail probability.
_MAX_DF = 1e9


def _log_gamma_ratio(a: str) -> str:
    """Return a SQL expression for ln(Gamma(a + 1/2) / Gamma(a))."""
    z = f"({a} + {_STIRLING_SHIFT})"
    stirling = (
        f"ln{z} / 2 - 1 / (8 * {z}) + 1 / (192 * pow({z}, 3)) - 1 / (640 * pow({z}, 5))"
    )
    return f"aggregate(sequence(0, {_STIRLING_SHIFT - 1}), {stirling}, (total, k) -> total - log1p(0.5D / ({a} + k)))"


def _beta_continued_fraction(a: str, b: str, x: str) -> str:
    """Return SQL for the continued fraction K of DLMF 8.17.22, where I_x(a, b) = x^a (1 - x)^b / (a B(a, b) K)."""
    odd = f"({a} + m) * ({a} + {b} + m) * {x} / (({a} + 2 * m) * ({a} + 2 * m + 1))"
    even = f"(m + 1) * ({b} - m - 1) * {x} / (({a} + 2 * m + 1) * ({a} + 2 * m + 2))"
    return f"aggregate(sequence({_CONTINUED_FRACTION_TERMS}, 0), 1D, (deeper, m) -> 1 - {odd} / (1 + {even} / deeper))"


def with_student_tail(df: DataFrame, t: str, dof: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the upper-tail probability P(T > ``t``) for ``dof`` degrees of freedom."""
    dof = f"if({dof} > {_MAX_DF}D, {_MAX_DF}D, {dof})"
    a = f"({dof} / 2)"
    x = f"({dof} / ({dof} + {t} * {t}))"
    one_minus_x = f"({t} * {t} / ({dof} + {t} * {t}))"
    prefactor = f"exp({_log_gamma_ratio(a)} - {a} * log1p({t} * {t} / {dof})) * sqrt({one_minus_x} / pi())"
    # The continued fraction converges quickly on one side of the beta distribution's mean; use symmetry on the other.
    two_tailed_prob = f"""if(
        {t} * {t} * ({dof} + 2) > 3 * {dof},
        {prefactor} / ({a} * {_beta_continued_fraction(a, "0.5D", x)}),
        1 - {prefactor} / (0.5D * {_beta_continued_fraction("0.5D", a, one_minus_x)})
    )"""
    one_tailed_df = df.withColumn(output_col, F.expr(two_tailed_prob) / 2)
    return one_tailed_df.withColumn(
        output_col, F.expr(f"if({t} > 0, {output_col}, 1 - {output_col})")
    )
