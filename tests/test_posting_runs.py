"""Tests that match counts from posting runs equal set-union counts while joining far fewer rows."""

from random import Random

import pytest

from tunerank.operators.posting_runs import DOC_RANGE_SIZE, count_matches_by_runs
from tunerank.operators.relational import create_small_df
from tunerank.operators.tiles import TiledJoin


def generate_term_sets(
    rng: Random, num_sets: int, probabilities: list[float], num_rare_terms: int
) -> list[set[str]]:
    """Generate sets containing each common term with its given probability, plus up to two rare terms."""
    common_sets = (
        {f"c{i}" for i, p in enumerate(probabilities) if rng.random() < p}
        for _ in range(num_sets)
    )
    return [
        terms | {f"r{rng.randrange(num_rare_terms)}" for _ in range(2)}
        for terms in common_sets
    ]


def collect_match_counts(
    spark,
    queries: list[set[str]],
    texts: list[set[str]],
    range_size: int = DOC_RANGE_SIZE,
) -> dict[int, int]:
    terms_df, postings_df = (
        create_small_df(
            spark,
            [(i, term) for i, terms in enumerate(term_sets) for term in terms],
            f"{key} long, term string",
        )
        for key, term_sets in (("search", queries), ("id", texts))
    )
    return dict(count_matches_by_runs(terms_df, postings_df, range_size).collect())


def reference_match_counts(
    queries: list[set[str]], texts: list[set[str]]
) -> dict[int, int]:
    counts = (sum(not query.isdisjoint(text) for text in texts) for query in queries)
    return {i: count for i, count in enumerate(counts) if count}


@pytest.mark.overlap
@pytest.mark.parametrize("stretch", [1, 7, DOC_RANGE_SIZE])
def test_counts_match_brute_force(spark, stretch):
    rng = Random(1)
    probabilities = [0.5 / rank for rank in range(1, 100)]
    queries = [*generate_term_sets(rng, 150, probabilities, 400), {"unknown"}]
    texts = generate_term_sets(rng, 300, probabilities, 400)
    assert collect_match_counts(
        spark, queries, texts, stretch
    ) == reference_match_counts(queries, texts)


@pytest.mark.overlap
@pytest.mark.parametrize("texts", [[], [{"other"}]])
def test_returns_no_rows_when_no_terms_match(spark, texts):
    assert collect_match_counts(spark, [{"word"}], texts) == {}


def test_posting_runs_reduce_join_size_for_common_terms(spark, monkeypatch):
    join_sizes, original_rows = [], TiledJoin.rows
    monkeypatch.setattr(
        TiledJoin,
        "rows",
        lambda join: join_sizes.append(join.output_rows) or original_rows(join),
    )
    rng, probabilities = Random(2), [1 / 3] * 6
    queries = generate_term_sets(rng, 1000, probabilities, 20_000)
    texts = generate_term_sets(rng, 10_000, probabilities, 20_000)
    assert collect_match_counts(spark, queries, texts) == reference_match_counts(
        queries, texts
    )
    naive_join_size = sum(p**2 for p in probabilities) * len(queries) * len(texts)
    assert sum(join_sizes) < naive_join_size / 50
