"""Encode business codes as model features. Codes are matched exactly, without trimming or case folding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from promotide.domain import OWN_BRAND, PROMOTION_NUMBERS


def promotion_number(code_col: str) -> Column:
    """Map a promotion code to its priority from 1 to 5, or null for an unknown code."""
    when_clauses = " ".join(
        f"WHEN '{code}' THEN {priority}" for code, priority in PROMOTION_NUMBERS.items()
    )
    return F.expr(f"CASE {code_col} {when_clauses} END")


def own_brand_flag(brand_type_col: str = "brand_type_cd") -> Column:
    """Return the category '1' for an own brand and '0' for any other brand type, including null."""
    return F.when(F.col(brand_type_col) == OWN_BRAND, "1").otherwise("0")
