"""Exact match counts from run-length encoded postings, for queries or texts of any length.

Documents are renumbered by the high-fanout terms they contain, so that those terms' postings form few runs of
consecutive ids (Lemire, Kaser and Aouiche 2010): one for the highest-fanout term, at most two for the next, and so on.
A query joins only the boundaries of its terms' runs, and its match count is the length of the union of those runs.

A term that is scattered across the documents still needs about one run per posting.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunerank.operators.lineage import materialize
from tunerank.operators.relational import dense_ids, global_top_k
from tunerank.operators.tiles import TiledJoin, count_rows_per_join_key

# Number of terms that determine the document order: one per bit of a non-negative long.
ORDERING_TERMS = 63

# Runs are split into ranges of this many documents to bound how much one task aggregates for one query.
DOC_RANGE_SIZE = 2**20


def count_matches_by_runs(
    terms: DataFrame, postings: DataFrame, range_size: int = DOC_RANGE_SIZE
) -> DataFrame:
    """Return ``(search, match_count)`` for matched searches, given distinct ``(search, term)`` and ``(id, term)``."""
    terms = terms.select("search", "term")
    postings = postings.select("id", "term")
    boundaries = materialize(
        _run_boundaries(_renumber_postings(terms, postings), range_size)
    )
    joined = TiledJoin(terms, boundaries, ["term"]).rows()
    deltas = (
        joined.groupBy("search", "stretch", "place")
        .agg(F.sum("step").alias("step"))
        .filter("step <> 0")
    )

    open_runs = F.sum("step").over(
        Window.partitionBy("search", "stretch").orderBy("place")
    )
    match_count = F.expr(
        "sum(CASE open_runs WHEN 0 THEN place WHEN step THEN -place END) AS match_count"
    )
    return deltas.withColumn("open_runs", open_runs).groupBy("search").agg(match_count)


def _renumber_postings(terms: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the query terms' postings as ``(term, place)``, where ``place`` is the renumbered document id."""
    key_counts = materialize(count_rows_per_join_key(terms, postings, ["term"]))
    pair_count_order = [F.expr("double(left_rows) * right_rows").desc(), "term"]
    top_terms = global_top_k(key_counts, pair_count_order, ORDERING_TERMS, "rank")
    term_bits = top_terms.selectExpr(
        "term", f"shiftleft(1L, int({ORDERING_TERMS - 1} - rank)) AS bit"
    )

    matched = materialize(
        postings.join(key_counts, "term", "left_semi").join(
            F.broadcast(term_bits), "term", "left"
        )
    )
    signatures = materialize(
        matched.groupBy("id").agg(F.bit_or("bit").alias("signature"))
    )
    return matched.join(
        dense_ids(signatures, ["signature", "id"], "place"), "id"
    ).select("term", "place")


def _run_boundaries(postings: DataFrame, range_size: int) -> DataFrame:
    """Return ``(term, stretch, place, step)``, with ``step`` 1 at the start of a run and -1 just past its end.

    Each posting starts as a run of length one; the steps between adjacent postings then cancel out.
    """
    deltas = postings.selectExpr(
        "term",
        f"place div {range_size} AS stretch",
        "stack(2, place, 1, place + 1, -1) AS (edge, step)",
    )
    merged = deltas.groupBy("term", "stretch", F.col("edge").alias("place")).agg(
        F.sum("step").alias("step")
    )
    return merged.filter("step <> 0")
