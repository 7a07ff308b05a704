"""Finite-value checks and deterministic pseudo-random sort keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(column: str) -> Column:
    """Return true for finite values and false for null, NaN and infinity. The result is never null."""
    return F.expr(f"{column} IS NOT NULL AND abs({column}) < double('inf')")


def finite_or_null(column: str) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    return F.when(is_finite(column), F.col(column))


def seeded_digest(seed: int, *columns: str) -> Column:
    """Return a pseudo-random sort key that is deterministic across runs and file layouts."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *columns))
