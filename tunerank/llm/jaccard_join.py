"""Near-duplicate detection by Jaccard similarity of word shingles, using a Chosen Path similarity join.

Implements the join of Christiani, Pagh and Sivertsen (2018). Each shingle set is embedded as a fixed number of
MinHash tokens. Each run recursively partitions the sets on sampled tokens, so two sets stay in the same bucket as
long as those tokens match. Once a bucket is small enough, its sketches are compared by brute force. The resulting
candidates are verified on their actual shingles, so every link is exact and is counted only once.

In both stages, the sets close to the centre of a large group form a core and are not compared with each other.
Groups with many sets outside their core are compared on their differences from the centre; see ``loose_crowds``.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tunerank.llm.arrays import (
    hash_texts,
    split_lowercase_words,
    mix_bits,
    shingle_hashes,
    binaries_to_matrix,
    slice_texts,
)
from tunerank.llm.links import (
    MAX_BLOCK_TOKENS,
    NO_CORE,
    ROW_BYTES,
    ColumnBatch,
    assign_clusters,
    compare_in_tiles,
    find_connected_components,
    report_core_links,
    partition_by_neighbourhood,
    partition_into_blocks,
    deduplicate_by_fingerprint,
    find_loose_groups,
    count_shared_tokens,
    expand_cores,
)
from tunerank.llm.loose_crowds import ProfileComparison
from tunerank.operators.lineage import (
    materialize,
    materialize_counted,
    materialize_measured,
    scratch_scope,
)
from tunerank.operators.relational import broadcast_if_small, top_k, union_all

NUM_MINHASHES = 128
SPLITS_PER_PASS = 2
EXPECTED_DEPTH = 4
SHINGLES_PER_STEP = 1024
CENTRE_SAMPLE_SIZE = 9
ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for the Chosen Path similarity join.

    ``recall`` is the minimum probability of finding a pair whose similarity equals ``threshold``; more similar pairs
    are found with higher probability. Buckets of up to ``bucket_rows`` sets are not split further, and larger groups
    are compared in blocks of about that size.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    bucket_rows: int = 512
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )

    @cached_property
    def _agreement_chances(self) -> list[float]:
        """Binomial distribution of the number of matching MinHash tokens for a pair at the threshold."""
        p, q = self.threshold, 1 - self.threshold
        return [
            math.comb(NUM_MINHASHES, k) * p**k * q ** (NUM_MINHASHES - k)
            for k in range(NUM_MINHASHES + 1)
        ]

    @cached_property
    def min_agreement(self) -> int:
        """Minimum matching tokens for a candidate pair. This filter uses up to a fifth of the false negative budget."""
        return sum(
            cdf <= (1 - self.recall) / 5 for cdf in accumulate(self._agreement_chances)
        )

    def runs_for(self, depth: int) -> int:
        """Return the number of runs needed to reach the target recall when a pair must survive ``depth`` splits."""
        match_rates = np.arange(self.min_agreement, NUM_MINHASHES + 1) / NUM_MINHASHES
        extra_branch_prob, n_branches = math.modf(1 / self.threshold)
        miss_probs = np.zeros_like(match_rates)
        for _ in range(depth):
            branch_miss_probs = 1 - match_rates + match_rates * miss_probs
            miss_probs = branch_miss_probs**n_branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_probs
            )
        agreement_probs = self._agreement_chances[self.min_agreement :]
        return next(
            n_runs
            for n_runs in count(1)
            if np.dot(agreement_probs, 1 - miss_probs**n_runs) >= self.recall
        )


def cluster_by_jaccard(
    docs: DataFrame,
    settings: ChosenPathConfig = ChosenPathConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents and return ``(key, class_id, n_links)`` for every row.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least the threshold. ``n_links`` is
    the number of other rows linked directly, and ``class_id`` is the smallest key in the connected component. Text
    is lowercased and split on whitespace, and is never truncated.

    A text shorter than one shingle is treated as a single shingle; null or blank texts have no links. Duplicate rows
    are treated as exact copies and are all returned, as are rows with a null key. Other columns are ignored, and
    empty input produces an empty result.
    """
    return _cluster_documents(docs, settings, key, text, count_links=True)


def _cluster_documents(
    docs: DataFrame, settings: ChosenPathConfig, key: str, text: str, count_links: bool
) -> DataFrame:
    """Cluster documents. Without ``count_links``, clusters are the same but ``n_links`` only flags linked rows."""
    texts = docs.select(
        F.col(key).alias("id"),
        F.xxhash64(text).alias("checksum"),
        F.col(text).alias("text"),
    )
    with scratch_scope(docs.sparkSession) as keep:
        sketched = texts.select(
            "id", "checksum", _minhash_sketch_column(settings).alias("sketches")
        )
        members = materialize(sketched.select("id", "checksum", "sketches.*"))
        nodes = materialize(
            deduplicate_by_fingerprint(
                members, "id", "checksum", "size", "tokens", "sketch"
            )
        )
        with scratch_scope(docs.sparkSession) as keep_candidates:
            candidates = keep_candidates(_compare_sketches(nodes, settings))
        clusters = assign_clusters(
            members,
            nodes,
            _compare_shingles(texts, nodes, candidates, settings, count_links),
        )
        return keep(clusters.select(F.col("id").alias(key), "class_id", "n_links"))


def drop_near_duplicates(
    docs: DataFrame,
    settings: ChosenPathConfig = ChosenPathConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each ``cluster_by_jaccard`` cluster, preserving all columns.

    Rows are identified by key. Rows with a null key are dropped, and rows that share a key are kept or dropped
    together, except that linked rows with the same key and text are deduplicated to one.
    """
    docs = docs.filter(F.col(key).isNotNull())
    clusters = _cluster_documents(docs, settings, key, text, count_links=False).toDF(
        "id", "class_id", "n_links"
    )
    id_stats = clusters.groupBy("id").agg(
        F.expr("count_if(id = class_id) AS leading"), F.max("n_links").alias("links")
    )
    duplicate_ids, stats = materialize_measured(
        id_stats.filter("leading <> 1 AND links > 0"),
        bytes="coalesce(sum(octet_length(string(id)) + 32), 0)",
        repeated="count_if(leading > 1)",
    )
    ids = broadcast_if_small(duplicate_ids, stats["bytes"])
    unique_docs = docs.join(ids, docs[key] == ids["id"], "left_anti")
    if not stats["repeated"]:
        return unique_docs
    repeated_docs = docs.join(
        ids, (docs[key] == ids["id"]) & (ids["leading"] > 1), "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates([key, text]))


def _summarize_shingle_sets(
    settings: ChosenPathConfig,
    summarize: Callable,
    arrow_type: pa.DataType,
    sql_type: str,
) -> Column:
    """Return a column that applies ``summarize`` to the shingle set of each ``text``."""

    @F.arrow_udf(sql_type)
    def summarize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_texts(texts):
                words, offsets = split_lowercase_words(texts[chunk])
                word_hashes = hash_texts(words.dictionary)[words.indices.to_numpy()]
                shingle_sets = (
                    shingle_hashes(word_hashes[start:stop], settings.shingle_words)
                    for start, stop in pairwise(offsets)
                )
                yield pa.array(
                    [
                        summarize(shingles) if len(shingles) else None
                        for shingles in shingle_sets
                    ],
                    arrow_type,
                )

    return summarize_batches(F.make_valid_utf8("text"))


def _minhash_sketch_column(settings: ChosenPathConfig) -> Column:
    """Return a struct of each set's ``fingerprint``, ``size``, 4-byte MinHash ``tokens`` and ``sketch`` (1 byte per token)."""
    multipliers = (
        np.random.default_rng(settings.seed).integers(
            2**32, size=(NUM_MINHASHES, 1), dtype=np.uint32
        )
        | 1
    )

    def compute_sketch(shingles: np.ndarray) -> tuple:
        hashes32 = shingles.astype(np.uint32)
        chunks = (
            hashes32[start : start + SHINGLES_PER_STEP]
            for start in range(0, len(hashes32), SHINGLES_PER_STEP)
        )
        tokens = np.min([(multipliers * chunk).min(axis=1) for chunk in chunks], axis=0)
        sketch = mix_bits(tokens.astype(np.uint64)).astype(np.uint8)
        return (
            xxh3_128_digest(shingles),
            len(shingles),
            tokens.tobytes(),
            sketch.tobytes(),
        )

    arrow_type = pa.struct(
        {
            "fingerprint": pa.binary(),
            "size": pa.int64(),
            "tokens": pa.binary(),
            "sketch": pa.binary(),
        }
    )
    return _summarize_shingle_sets(
        settings,
        compute_sketch,
        arrow_type,
        "fingerprint binary, size long, tokens binary, sketch binary",
    )


def _split(bucketed: DataFrame, threshold: float) -> DataFrame:
    """Split each ``bucket`` into child buckets on each sampled token, sampling ``1 / threshold`` tokens on average."""
    extra_branch_prob, n_branches = math.modf(1 / threshold)
    branches_sql = f"sequence(1, {int(n_branches)} + int(pmod(xxhash64(bucket), 1000000) < {extra_branch_prob * 1e6}))"
    token_sql = (
        f"substring(tokens, 1 + 4 * pmod(xxhash64(bucket, branch), {NUM_MINHASHES}), 4)"
    )
    branched = bucketed.selectExpr(
        "node", "tokens", "bucket", f"explode({branches_sql}) AS branch"
    )
    return branched.selectExpr(
        "node", "tokens", f"xxhash64(bucket, branch, {token_sql}) AS bucket"
    )


def _are_candidates(
    left_sketch: str, right_sketch: str, settings: ChosenPathConfig
) -> Column:
    matches_sql = f"filter(sequence(1, {NUM_MINHASHES}), at -> substring({left_sketch}, at, 1) = substring({right_sketch}, at, 1))"
    return F.size(F.expr(matches_sql)) >= settings.min_agreement


def _dense_bucket_sketch(settings: ChosenPathConfig, n_samples: int = 8) -> Column:
    """Return an aggregate that yields a sketch from a sampled candidate pair if the bucket is dense, or null otherwise.
    A bucket is dense if at least a quarter of its sampled pairs are candidates, so further splits would gain little.
    """
    sample_sql = "{}_by(sketch, xxhash64(bucket, node, {}))".format
    pairs = ((sample_sql("min", i), sample_sql("max", i)) for i in range(n_samples))
    candidates = F.array_compact(
        F.array(
            *(
                F.when(_are_candidates(*pair, settings), F.expr(pair[0]))
                for pair in pairs
            )
        )
    )
    return F.get(candidates, n_samples // 4 - 1)


def _build_leaf_buckets(
    nodes: DataFrame, runs: range, covered_depth: int, settings: ChosenPathConfig
) -> tuple[list[DataFrame], int, DataFrame | None]:
    """Return the leaf buckets of ``runs`` as ``(bucket, node, centre)``, the maximum depth reached, and the nodes
    that were split beyond ``covered_depth``, if any. Only dense buckets have a centre.
    """
    roots_sql = f"explode(transform(sequence({runs[0]}, {runs[-1]}), run -> xxhash64({settings.seed}, run))) AS bucket"
    bucketed = nodes.selectExpr("node", "tokens", roots_sql)
    leaves = []
    deep_nodes = None
    is_large = f"count > {settings.bucket_rows}"
    for depth in count(SPLITS_PER_PASS, SPLITS_PER_PASS):
        for _ in range(SPLITS_PER_PASS):
            bucketed = _split(bucketed, settings.threshold)
        assignments = bucketed.select("bucket", "node")
        bucket_sizes, stats = materialize_measured(
            assignments.groupBy("bucket").count().filter("count > 1"),
            buckets="count(*)",
            large=f"sum(count * int({is_large}))",
        )
        collisions = materialize(
            assignments.join(
                broadcast_if_small(bucket_sizes, stats["buckets"] * ROW_BYTES), "bucket"
            )
        )
        leaves.append(
            collisions.filter(f"NOT {is_large}").selectExpr(
                "bucket", "node", "binary(NULL) AS centre"
            )
        )
        if not stats["large"]:
            return leaves, depth, deep_nodes

        large_bytes = stats["large"] * ROW_BYTES
        large_buckets = nodes.join(
            broadcast_if_small(collisions.filter(is_large), large_bytes), "node"
        )
        centres, stats = materialize_measured(
            large_buckets.groupBy("bucket").agg(
                _dense_bucket_sketch(settings).alias("centre")
            ),
            sparse="count_if(centre IS NULL)",
        )
        with_centres = collisions.select("bucket", "node").join(centres, "bucket")
        leaves.append(with_centres.filter("centre IS NOT NULL"))
        if not stats["sparse"]:
            return leaves, depth, deep_nodes

        pending = broadcast_if_small(
            with_centres.filter("centre IS NULL").drop("centre"), large_bytes
        )
        bucketed = nodes.join(pending, "node")
        if depth == covered_depth:
            deep_nodes = materialize(nodes.join(pending, "node", "left_semi"))


def _compare_sketches(nodes: DataFrame, settings: ChosenPathConfig) -> DataFrame:
    """Compare sketches in the leaf buckets and return ``(node, anchor, is_dense)``. Each candidate pair shares an anchor.

    Deeper splits need more runs to reach the target recall, so sets that exceed the depth covered by the runs so far
    get additional runs restricted to those sets.
    """
    buckets = []
    runs_done = 0
    depth = EXPECTED_DEPTH
    pending = nodes
    while pending is not None and (runs := range(runs_done, settings.runs_for(depth))):
        leaves, depth, pending = _build_leaf_buckets(pending, runs, depth, settings)
        buckets, runs_done = buckets + leaves, runs.stop

    def is_candidate(left: ColumnBatch, right: ColumnBatch) -> np.ndarray:
        matches = binaries_to_matrix(left["sketch"], np.uint8)[
            :, None
        ] == binaries_to_matrix(right["sketch"], np.uint8)
        return (
            np.bitwise_count(matches.view(np.uint64)).sum(axis=2, dtype=np.uint8)
            >= settings.min_agreement
        )

    sketches = union_all(buckets).join(nodes.select("node", "copies", "sketch"), "node")
    single_block_exprs = "0L AS block", "1L AS partners", f"{NO_CORE} AS core"
    small_buckets = sketches.filter("centre IS NULL").selectExpr(
        "bucket", "node", "copies", "sketch", *single_block_exprs
    )
    # Only connectivity matters here, and all sketches that match the centre are already connected through it.
    core = (
        F.when(_are_candidates("sketch", "centre", settings), 0)
        .otherwise(NO_CORE)
        .alias("core")
    )
    dense_buckets = sketches.filter("centre IS NOT NULL").select(
        F.col("bucket").alias("path"), "node", "copies", "sketch", core
    )
    dense_buckets, n_dense_rows = materialize_counted(dense_buckets)
    candidates = [
        compare_in_tiles(small_buckets, is_candidate).withColumn(
            "is_dense", F.lit(False)
        )
    ]
    if n_dense_rows:
        load = F.lit(1 / settings.bucket_rows)
        dense_buckets = expand_cores(dense_buckets, ["path"], load, is_candidate)
        blocks = partition_into_blocks(dense_buckets, ["path"], load).drop("path")
        link_reports = compare_in_tiles(blocks, is_candidate).union(
            report_core_links(dense_buckets, ["path"])
        )
        candidates.append(link_reports.withColumn("is_dense", F.lit(True)))
    return union_all(candidates).drop("links").distinct()


def _with_shingles(
    nodes: DataFrame, node_bytes: int, texts: DataFrame, settings: ChosenPathConfig
) -> DataFrame:
    """Add a ``shingles`` column to the materialized ``nodes``, recomputing shingles only for their texts."""
    lookup = broadcast_if_small(nodes, node_bytes)
    joined = texts.join(
        lookup,
        texts["id"].eqNullSafe(lookup["id"])
        & (texts["checksum"] == lookup["checksum"]),
    )
    shingles = _summarize_shingle_sets(
        settings, np.ndarray.tobytes, pa.binary(), "binary"
    )
    return joined.withColumn("shingles", shingles).drop("id", "checksum", "text")


def _compute_majority_centres(shingle_sets: DataFrame) -> DataFrame:
    """Compute a ``centre`` for each ``root``: the shingles present in a majority of its sampled sets."""

    def majority_shingles(sampled_sets: list[bytes]) -> bytes:
        shingles, counts = np.unique(
            np.frombuffer(b"".join(sampled_sets), np.uint64), return_counts=True
        )
        return shingles[2 * counts > len(sampled_sets)].tobytes()

    @F.arrow_udf("binary")
    def majority_udf(samples: pa.Array) -> pa.Array:
        return pa.array(
            [majority_shingles(sampled_sets.as_py()) for sampled_sets in samples],
            pa.binary(),
        )

    sampled_nodes = top_k(
        shingle_sets.select("root", "node"),
        ["root"],
        [F.xxhash64("node"), "node"],
        CENTRE_SAMPLE_SIZE,
    )
    sampled_sets = shingle_sets.join(materialize(sampled_nodes), "node", "left_semi")
    return sampled_sets.groupBy("root").agg(
        majority_udf(F.collect_list("shingles")).alias("centre")
    )


def _materialize_centres(centres: DataFrame) -> DataFrame:
    centres, stats = materialize_measured(
        centres, bytes=f"sum(length(centre) + {ROW_BYTES})"
    )
    return broadcast_if_small(centres, stats["bytes"])


def _compute_centre_similarity(
    shingle_sets: DataFrame, centres: DataFrame
) -> DataFrame:
    """Return ``(root, node, closeness)``, the Jaccard similarity between each set and its group's centre."""

    def jaccard(*pair: pa.Scalar) -> float:
        left, right = (np.frombuffer(scalar.as_py(), np.uint64) for scalar in pair)
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return intersection_size / (len(left) + len(right) - intersection_size)

    @F.arrow_udf("double")
    def jaccard_udf(left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
        return pa.array(map(jaccard, left_sets, right_sets), pa.float64())

    return shingle_sets.join(centres, "root").select(
        "root", "node", jaccard_udf("shingles", "centre").alias("closeness")
    )


def _assign_cores(
    shingle_sets: DataFrame, centres: DataFrame, threshold: float, count_links: bool
) -> DataFrame:
    """Return ``(node, core)`` for the sets that belong to their group's core.

    Jaccard distance obeys the triangle inequality, so any two sets within half the maximum distance of a centre are
    linked. Without ``count_links``, the core is larger: the member nearest the centre and every set linked to it.
    """
    similarities = materialize(_compute_centre_similarity(shingle_sets, centres))
    min_similarity = (1 + threshold) / 2 + ROUNDING_MARGIN
    if not count_links:
        nearest_nodes = materialize(
            similarities.groupBy("root").agg(
                F.max_by("node", "closeness").alias("node")
            )
        )
        nearest_sets = (
            shingle_sets.join(nearest_nodes, "node", "left_semi")
            .selectExpr("root", "shingles AS centre")
            .distinct()
        )
        similarities = materialize(
            _compute_centre_similarity(shingle_sets, _materialize_centres(nearest_sets))
        )
        min_similarity = threshold
    return (
        similarities.filter(F.col("closeness") >= min_similarity)
        .selectExpr("node", "0 AS core")
        .distinct()
    )


def _compare_shingles(
    texts: DataFrame,
    nodes: DataFrame,
    candidates: DataFrame,
    settings: ChosenPathConfig,
    count_links: bool,
) -> DataFrame:
    """Verify candidates by comparing exact shingle sets within each connected component of the candidate graph.

    A component that fits in one block gets an all-pairs comparison. In a larger one, a set that was never a candidate
    in a dense bucket is compared only with the sets it was connected to in a small bucket.
    """
    load = F.expr(
        f"greatest(1 / {settings.bucket_rows}, least(size / {MAX_BLOCK_TOKENS}, 1))"
    )
    components = materialize(
        find_connected_components(candidates).join(
            nodes.select("node", "copies", "size", "id", "checksum"), "node"
        )
    )
    component_sizes = components.groupBy("root").agg(
        F.sum(load).alias("load"), F.count("*").alias("members")
    )
    large_roots, stats = materialize_measured(
        component_sizes.filter("load > 1"), members="sum(members)"
    )
    if not stats["members"]:
        blocks = partition_into_blocks(
            components.withColumn("core", F.lit(NO_CORE)), ["root"], load
        )
        return _compare_full_sets(blocks, texts, settings)

    large_components = materialize(components.join(large_roots, "root", "left_semi"))
    shingle_sets = _with_shingles(
        large_components, stats["members"] * ROW_BYTES, texts, settings
    )
    shingle_sets = materialize(shingle_sets.select("root", "node", "shingles"))
    centres = _materialize_centres(_compute_majority_centres(shingle_sets))
    cores = _assign_cores(shingle_sets, centres, settings.threshold, count_links)
    home_anchor = F.expr("IF(bool_or(is_dense), NULL, min(anchor)) AS home")
    home_anchors = (
        candidates.join(large_components, "node", "left_semi")
        .groupBy("node")
        .agg(home_anchor)
    )
    annotated = (
        components.join(cores, "node", "left")
        .join(home_anchors, "node", "left")
        .fillna(NO_CORE, ["core"])
    )
    components, stats = materialize_measured(annotated, local="count(home)")
    neighbourhoods = candidates.filter("NOT is_dense") if stats["local"] else None

    link_reports = []
    if (
        loose_groups := find_loose_groups(
            components.filter("home IS NULL"), ["root"], load
        )
    ) is not None:
        loose_members, loose_sets = (
            df.join(loose_groups, "root", "left_semi")
            for df in (components, shingle_sets)
        )
        comparison = ProfileComparison(
            settings.threshold, settings.bucket_rows, count_links
        )
        link_reports.append(
            comparison.reports(
                loose_members, loose_sets.join(centres, "root"), neighbourhoods
            )
        )
        components = materialize(components.join(loose_groups, "root", "left_anti"))
    blocks = partition_by_neighbourhood(components, neighbourhoods, load)
    return union_all(
        [
            *link_reports,
            _compare_full_sets(blocks, texts, settings),
            report_core_links(components, ["root"]),
        ]
    )


def _compare_full_sets(
    blocks: DataFrame, texts: DataFrame, settings: ChosenPathConfig
) -> DataFrame:
    """Compare the full shingle sets of nodes that are already partitioned into blocks."""
    n_visits_sql = (
        "coalesce(array_size(visits), 0)" if "visits" in blocks.columns else "0"
    )
    blocks, stats = materialize_measured(
        blocks.drop("root", "home"),
        bytes=f"coalesce(sum({ROW_BYTES} + 8 * {n_visits_sql}), 0)",
    )

    def is_similar(left: ColumnBatch, right: ColumnBatch) -> np.ndarray:
        shingle_sets = (
            [np.frombuffer(shingles, np.uint64) for shingles in side["shingles"]]
            for side in (left, right)
        )
        intersection_sizes = count_shared_tokens(*shingle_sets)
        return (
            intersection_sizes
            / (left["size"][:, None] + right["size"] - intersection_sizes)
            >= settings.threshold
        )

    return compare_in_tiles(
        _with_shingles(blocks, stats["bytes"], texts, settings), is_similar
    )
