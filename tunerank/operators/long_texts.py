"""Exact top-k retrieval for very long queries or texts, using MaxScore-style pruning of non-essential terms.

A few top candidates are scored first to give each query a threshold (``floor``) that its hits must reach (Turtle and
Flood 1995). The high-fanout terms of every query and text are then sorted in one global order, by descending fanout.
The leading terms whose combined score cannot reach the threshold are non-essential. A hit's last shared term is
essential on both sides, so only essential terms are joined. The rest are looked up only for the resulting pairs.

No bound can distinguish texts that contain only the same high-fanout terms. All such pairs are scored in a tiled join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunerank.functions.scores import SCORE_STEPS_PER_UNIT, rounded_score
from tunerank.operators.lineage import materialize
from tunerank.operators.relational import top_k, union_all
from tunerank.operators.tiles import TiledJoin

_PAIR = ["search", "field", "id"]
_SCORE = "sum(repeats * weight) AS score"

# Slightly below the minimum scores that, after rounding, tie and beat the threshold respectively.
_TO_TIE = f"greatest(floor - {0.51 / SCORE_STEPS_PER_UNIT}D, 1e-30)"
_TO_BEAT = f"(floor + {0.49 / SCORE_STEPS_PER_UNIT}D)"


def merge_max_scores(score_dfs: Sequence[DataFrame]) -> DataFrame:
    """Return ``(search, id, _score)`` with each pair's rounded maximum score across all inputs and fields."""
    all_scores = union_all(df.select("search", "id", "score") for df in score_dfs)
    return all_scores.groupBy("search", "id").agg(
        rounded_score(F.max("score")).alias("_score")
    )


def merge_long_text_scores(
    score_dfs: Sequence[DataFrame],
    join_inputs: Sequence[tuple[DataFrame, DataFrame]],
    k: int,
    fanout: float,
) -> DataFrame:
    """Merge the top scores in ``score_dfs`` with every pair from ``join_inputs`` that could be in a query's top ``k``.

    Each join input is a tuple of query terms ``(search, term, repeats)`` and postings ``(field, term, id, weight)``.
    """
    initial = [
        _score_top_candidates(terms, postings, k) for terms, postings in join_inputs
    ]
    best = materialize(
        top_k(
            merge_max_scores([*score_dfs, *initial]),
            ["search"],
            [F.desc("_score"), "id"],
            k,
            "place",
        )
    )
    thresholds = best.filter(f"place = {k - 1}").selectExpr(
        "search", "_score AS floor", "id AS last_id"
    )
    pruned = [
        _pruned_scores(terms, postings, thresholds, fanout)
        for terms, postings in join_inputs
    ]
    return merge_max_scores([best.withColumnRenamed("_score", "score"), *pruned])


def _score_top_candidates(terms: DataFrame, postings: DataFrame, k: int) -> DataFrame:
    """Compute full scores for each query's top ``k`` candidates, taken from its terms' highest-weighted postings.

    A query with fewer than ``k`` candidates has no other matches.
    """
    top_postings = materialize(
        top_k(postings, ["field", "term"], [F.desc("weight"), "id"], k)
    )
    partial = terms.join(top_postings, "term").groupBy(_PAIR).agg(F.expr(_SCORE))
    candidates = materialize(
        top_k(
            merge_max_scores([partial]), ["search"], [F.desc("_score"), "id"], k
        ).drop("_score")
    )
    return (
        candidates.join(terms, "search")
        .join(postings, ["term", "id"])
        .groupBy(_PAIR)
        .agg(F.expr(_SCORE))
    )


def _pruned_scores(
    terms: DataFrame, postings: DataFrame, thresholds: DataFrame, fanout: float
) -> DataFrame:
    terms, postings = _flag_essential_terms(
        terms.join(thresholds, "search"), postings, fanout
    )
    essential_terms = terms.filter("is_essential").drop("is_essential")
    joined = TiledJoin(
        essential_terms,
        postings.filter("is_essential").drop("is_essential"),
        ["field", "term"],
    ).rows()
    candidates = materialize(joined.groupBy(_PAIR).agg(F.expr(_SCORE)))
    skipped_by_query = candidates.join(
        terms.filter("NOT is_essential"), ["search", "field"]
    )
    skipped_by_text = candidates.join(
        postings.filter("NOT is_essential"), ["field", "id"]
    )
    skipped = (
        skipped_by_query.join(postings, ["field", "term", "id"]),
        skipped_by_text.join(essential_terms, ["search", "field", "term"]),
    )
    partial_scores = union_all(
        [
            candidates,
            *(df.selectExpr(*_PAIR, "repeats * weight AS score") for df in skipped),
        ]
    )
    return partial_scores.groupBy(_PAIR).agg(F.sum("score").alias("score"))


def _flag_essential_terms(
    terms: DataFrame, postings: DataFrame, fanout: float
) -> tuple[DataFrame, DataFrame]:
    """Return the query terms per field and the postings, both materialized with an ``is_essential`` flag.

    A query's upper bound sums its terms' maximum weights. A text's upper bound sums its own weights, each expressed as
    the largest fraction it contributes to any query's threshold. A text that can only tie also needs a low enough id.
    """
    query_stats = terms.groupBy("term").agg(
        F.expr("double(count(*)) AS queries"),
        F.expr(f"max(repeats / {_TO_TIE}) AS share_of_tie"),
        F.expr(f"max(repeats / {_TO_BEAT}) AS share_of_win"),
        F.max("last_id").alias("greatest_last_id"),
    )
    text_stats = postings.groupBy("field", "term").agg(
        F.count("*").alias("texts"), F.max("weight").alias("top_weight")
    )
    fanout_expr = "queries * texts / (queries + texts) AS crowding"
    bounds = materialize(
        text_stats.join(query_stats, "term").selectExpr("*", fanout_expr)
    )

    def cumulative_sum(value_expr: str, partition_col: str) -> Column:
        window = Window.partitionBy(partition_col, "field").orderBy(
            F.desc("crowding"), "term"
        )
        return F.sum(F.expr(value_expr)).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    is_low_fanout = F.col("crowding") <= fanout
    can_reach = cumulative_sum("repeats * top_weight", "search") >= F.expr(_TO_TIE)
    can_tie = (cumulative_sum("weight * share_of_tie", "id") >= 1) & F.expr(
        "id < greatest_last_id"
    )
    can_exceed = cumulative_sum("weight * share_of_win", "id") >= 1
    terms = terms.join(bounds, "term").withColumn(
        "is_essential", is_low_fanout | can_reach
    )
    postings = postings.join(bounds, ["field", "term"]).withColumn(
        "is_essential", is_low_fanout | can_tie | can_exceed
    )
    return (
        materialize(terms.select("search", "field", "term", "repeats", "is_essential")),
        materialize(postings.select("field", "term", "id", "weight", "is_essential")),
    )
