"""Deterministic splits and samples of a judgement list."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunerank.functions.numbers import seeded_digest
from tunerank.operators.lineage import materialize
from tunerank.operators.relational import dense_ids, global_top_k, position_in_group

SEED = 123
TEST_SIZE = 0.2
SAMPLED_QUERIES = 1000
FOLDS = 3

# Number of leading hex digits of the digest used to bucket and count rows for a split.
_HASH_PREFIX_DIGITS = 3


def train_test_split(
    df: DataFrame,
    keys: Sequence[str] = ("word", "_id"),
    test_size: float = TEST_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test``, true for exactly the fraction ``test_size`` of the rows (rounded up), chosen by key hash.

    The rows with the smallest digests form the test set. Counts per hash prefix identify the bucket containing the
    cutoff, so only that bucket is sorted. The other rows are not shuffled.
    """
    digest = seeded_digest(seed, *keys)
    bucketed = materialize(
        df.withColumn(
            "_lead",
            F.conv(F.substring(digest, 1, _HASH_PREFIX_DIGITS), 16, 10).cast("int"),
        )
    )
    bucket_sizes = dict(bucketed.groupBy("_lead").count().collect())
    remaining = math.ceil(sum(bucket_sizes.values()) * Fraction(str(test_size)))
    cutoff = 0
    while (
        cutoff < 16 ** _HASH_PREFIX_DIGITS and bucket_sizes.get(cutoff, 0) <= remaining
    ):
        remaining = remaining - bucket_sizes.get(cutoff, 0)
        cutoff = cutoff + 1
    select_exprs = *df.columns, f"_lead < {cutoff} AS is_test"
    if not remaining:
        return bucketed.selectExpr(*select_exprs)
    tied = dense_ids(
        bucketed.filter(f"_lead = {cutoff}").withColumn("_digest", digest),
        ["_digest", *keys],
        "_drawn",
    )
    other_buckets = bucketed.filter(f"_lead <> {cutoff}").selectExpr(*select_exprs)
    return other_buckets.union(
        tied.selectExpr(*df.columns, f"_drawn < {remaining} AS is_test")
    )


def stable_split(
    df: DataFrame,
    keys: Sequence[str] = ("word", "_id"),
    test_size: float = TEST_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test``, true for roughly the fraction ``test_size``. Assignments stay stable as the table grows."""
    return df.withColumn(
        "is_test",
        seeded_digest(seed, *keys) < f"{min(int(test_size * 16**8), 16**8 - 1):08x}",
    )


def draw_queries(
    judgements: DataFrame, n: int = SAMPLED_QUERIES, seed: int = SEED
) -> DataFrame:
    """Sample up to ``n`` words without replacement and return all their rows, adding ``sample_pos``."""
    words = (
        judgements.select("word")
        .distinct()
        .withColumn("_digest", seeded_digest(seed, "word"))
    )
    return judgements.join(
        global_top_k(words, ["_digest", "word"], n, "sample_pos").drop("_digest"),
        "word",
    )


def select_head_and_tail_hits(
    judgements: DataFrame, head: int = 4, tail: int = 3, min_size: int = 6
) -> DataFrame:
    """Select each word's best and worst hits by text score, adding ``side`` and ``list_pos``.

    Lists shorter than ``min_size`` are kept in full. A row in both the head and the tail is returned once for each.
    """
    sides_sql = f"""array(
        IF(list_size < {min_size}, 'all', NULL),
        IF(list_size >= {min_size} AND list_pos < {head}, 'head', NULL),
        IF(list_size >= {min_size} AND list_pos >= list_size - {tail}, 'tail', NULL))"""
    ranked = judgements.withColumns(
        {
            "list_pos": position_in_group(["word"], [F.desc("_score"), "hit_pos"]),
            "list_size": F.count("*").over(Window.partitionBy("word")),
        }
    )
    return (
        ranked.selectExpr("*", f"explode({sides_sql}) AS side")
        .filter("side IS NOT NULL")
        .drop("list_size")
    )


def sample_for_tuning(
    train_df: DataFrame, n: int = SAMPLED_QUERIES, n_folds: int = FOLDS
) -> DataFrame:
    """Sample ``n`` words, keep their head and tail hits (at most seven rows each) and assign each word a ``fold``."""
    return select_head_and_tail_hits(draw_queries(train_df, n)).selectExpr(
        "*", f"int(sample_pos % {n_folds}) AS fold"
    )
