"""Tests for early pruning of query-document pairs that cannot reach the top k."""

import pytest

from tests.support import collect_by_key
from tunerank.operators import common_terms


def make_postings_df(spark, term_expr: str, weight_expr: str):
    columns = (
        "'name' AS field",
        f"{term_expr} AS term",
        "string(id) AS id",
        "1L AS tf",
        f"{weight_expr} AS weight",
    )
    return spark.range(100, 115, numPartitions=1).selectExpr(*columns)


@pytest.mark.overlap
@pytest.mark.parametrize(
    ("weight", "best"),
    [
        ("id / 100D", {"114": 2.28, "113": 2.26, "112": 2.24}),
        ("0.5D", {"100": 1.0, "101": 1.0, "102": 1.0}),
    ],
)
def test_candidates_are_pruned_by_score_then_id(spark, weight, best):
    terms_df = spark.range(1).selectExpr(
        "id AS search", "'the' AS term", "2L AS repeats"
    )
    candidates_df = common_terms.find_top_k_candidates(
        terms_df, make_postings_df(spark, "'the'", weight), k=3, fanout=16
    )
    assert collect_by_key(candidates_df, "id", "_score") == best
