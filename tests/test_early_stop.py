"""Test which approximate searches need rescoring after early termination."""

import pytest

from tests.test_search_floors import make_postings_df
from tunerank.operators.common_terms import EarlyStop, find_top_k_candidates
from tunerank.operators.relational import create_small_df


@pytest.mark.overlap
def test_only_searches_with_multiple_common_terms_need_rescoring(spark):
    rows = [
        (search_id, term, 1)
        for search_id, term in [
            *enumerate(["the", "love"] * 4),
            (99, "the"),
            (99, "love"),
        ]
    ]
    terms_df = create_small_df(spark, rows, "search long, term string, repeats long")
    postings_df = make_postings_df(spark, "'the'", "0.5D").union(
        make_postings_df(spark, "'love'", "0.5D")
    )
    early_stop = EarlyStop(terms_df.select("search").distinct(), k=3, error=0.5)
    find_top_k_candidates(terms_df, postings_df, 3, 1, early_stop)
    assert early_stop.unfinished.collect() == [(99,)]
