"""Check that approximate jobs stay within their documented error bounds."""

import numpy as np
import pytest
from pytest import approx

from tests.support import assert_same_rows, collect_by_key, run_duckdb_query
from tunerank.plans import graphs, indexing, searches
from tunerank.plans.graphs_sql import edge_rows
from tunerank.plans.indexing_sql import BUILD_TRACK_INDEX
from tunerank.plans.searches_sql import search_ctes

NAME_SEARCH_SQL = f"WITH {edge_rows}, {search_ctes('SELECT name FROM edge_rows')}"


@pytest.mark.overlap
def test_graph_sizes(spark, medium_dir, odd_dir):
    statement = f"""
        WITH {edge_rows}
        SELECT entity, count(*) AS row_count, count(DISTINCT id) AS node_estimate,
               count(DISTINCT (least(id, id_2), greatest(id, id_2))) FILTER (id || id_2 IS NOT NULL) AS pair_estimate,
               count(DISTINCT name) AS name_estimate
        FROM edge_rows GROUP BY entity ORDER BY entity"""
    for data_dir in (medium_dir, odd_dir):
        estimates = sorted(graphs.approx_graph_sizes(spark, data_dir).collect())
        for row, exact in zip(
            estimates, run_duckdb_query(statement, data_dir).to_pylist(), strict=True
        ):
            assert (row.entity, row.row_count) == (
                exact.pop("entity"),
                exact.pop("row_count"),
            )
            assert {name: row[name] for name in exact} == approx(exact, rel=0.05, abs=2)


@pytest.mark.overlap
def test_match_counts(spark, medium_dir, odd_dir):
    statement = f"{NAME_SEARCH_SQL} SELECT word, count(_id) AS n FROM words LEFT JOIN matches USING (word) GROUP BY word"
    for data_dir in (medium_dir, odd_dir):
        exact = {
            row["word"]: row["n"]
            for row in run_duckdb_query(statement, data_dir).to_pylist()
        }
        estimates = collect_by_key(
            searches.approx_match_counts(spark, data_dir), "word", "match_estimate"
        )
        assert estimates == approx(exact, rel=0.1, abs=1)
        assert all(
            (estimates[word] == 0) == (count == 0) for word, count in exact.items()
        )


@pytest.mark.overlap
def test_name_search_is_exact_without_high_frequency_terms(spark, odd_dir):
    exact = run_duckdb_query(
        f"{NAME_SEARCH_SQL} SELECT word, _id, _score, hit_pos FROM hits", odd_dir
    )
    assert_same_rows(searches.approx_name_search(spark, odd_dir), exact)


@pytest.mark.overlap
def test_score_percentiles(spark, medium_dir, odd_dir):
    for data_dir in (medium_dir, odd_dir):
        documents = run_duckdb_query(BUILD_TRACK_INDEX, data_dir).to_pandas()
        estimates = collect_by_key(
            indexing.approx_score_percentiles(spark, data_dir),
            "measure",
            "percentile",
            "estimate",
        )
        assert len(estimates) == 4 * 99
        for (measure, percentile), estimate in estimates.items():
            values = documents[measure][np.isfinite(documents[measure])].to_numpy()
            assert estimate in values
            assert (
                100 * (values < estimate).mean() - 0.5
                <= percentile
                <= 100 * (values <= estimate).mean() + 0.5
            )
