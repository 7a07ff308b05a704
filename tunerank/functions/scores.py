"""Track scoring expressions: ``point`` for prominence and BM25 for text relevance."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunerank.schemas import POPULARITY_COLUMNS, RANK_COLUMNS

# Round text scores to six decimals so that equal matches tie regardless of summation order.
SCORE_STEPS_PER_UNIT = 1e6


def point_score(fields: Sequence[str] = (*POPULARITY_COLUMNS, *RANK_COLUMNS)) -> Column:
    """Return the product of the fields, ignoring nulls and zeros.

    Ranks are below 1, so a track with a missing rank scores higher than one that has it. The
    ``rank_coverage`` job measures this bias.
    """
    return reduce(
        operator.mul, (F.expr(f"coalesce(nullif({field}, 0D), 1D)") for field in fields)
    )


def inverse_document_frequency() -> Column:
    """Compute the BM25 IDF from the ``n_docs`` and ``df`` columns. The result is always positive."""
    return F.expr("ln(1D + (n_docs - df + 0.5D) / (df + 0.5D))")


def bm25_term_weight(k1: float, b: float) -> Column:
    """Compute a field's BM25 score for one query term occurrence from ``idf``, ``tf``, ``dl`` and ``avgdl``."""
    return F.expr(
        f"idf * {k1 + 1}D * tf / (tf + {k1}D * ({1 - b}D + {b}D * dl / avgdl))"
    )


def rounded_score(score: Column) -> Column:
    """Round the score to six decimals, avoiding the decimal conversion that makes ``round`` slow."""
    return F.rint(score * SCORE_STEPS_PER_UNIT) / SCORE_STEPS_PER_UNIT
