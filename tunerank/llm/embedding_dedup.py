"""Near-duplicate vector detection with a pivot-permutation index.

Nearby vectors rank a set of reference points (pivots) in nearly the same order (Chávez, Figueroa and
Navarro, 2008). Each vector is represented by its nearest pivots and added to the inverted lists of the first few.
Two vectors in the same list are a candidate pair if they share enough pivots, and are verified by cosine similarity.

Vectors within half the threshold angle of their nearest pivot form its core. All pairs in a core are guaranteed to be
linked, so their pairwise comparisons are skipped.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tunerank.llm.arrays import binaries_to_matrix
from tunerank.llm.links import (
    ColumnBatch,
    assign_clusters,
    compare_in_tiles,
    report_core_links,
    partition_into_blocks,
    deduplicate_by_fingerprint,
    count_shared_tokens,
)
from tunerank.llm.pivots import VECTORS_PER_MATMUL, PivotIndexConfig, Pivots, fit_pivots
from tunerank.llm.vectors import is_valid_vector
from tunerank.operators.lineage import materialize, materialize_counted, scratch_scope

BLOCKING_KEYS = ("scope", "length")


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    index: PivotIndexConfig = PivotIndexConfig(),
    key: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
) -> DataFrame:
    """Cluster near-duplicate vectors and return ``(key, n_links, component_id)`` for every row.

    Two rows are linked if the index pairs them and their double-precision cosine is at least ``min_cosine``.
    ``n_links`` counts a row's direct neighbors, and ``component_id`` is the minimum key in its connected component.
    Rows are compared only if their vectors have the same length and their ``within`` values are equal and non-null.

    Vectors that are null, empty or zero, or that contain a null or non-finite element, are never linked.
    Duplicate rows are always linked to each other; all of them are returned, as are rows with a null key.
    Other columns are ignored, and empty input gives empty output.
    """
    rows = vectors.select(
        F.col(key).alias("id"),
        F.col(vector).alias("vector"),
        (F.col(within) if within else F.lit(0)).alias("scope"),
    )
    is_eligible = (
        F.col("scope").isNotNull()
        & is_valid_vector("vector")
        & F.exists("vector", lambda x: x != 0)
    )
    fingerprint = F.expr(
        "binary(concat_ws(' ', xxhash64(scope, vector), xxhash64(1, vector, scope)))"
    )
    members = rows.withColumn("fingerprint", F.when(is_eligible, fingerprint))
    dtype = (
        np.float32
        if rows.schema["vector"].dataType.elementType == FloatType()
        else np.float64
    )

    with scratch_scope(vectors.sparkSession) as keep:
        nodes, n_nodes = materialize_counted(
            deduplicate_by_fingerprint(members, "scope", "vector")
        )
        pivots = fit_pivots(
            *_sample_vectors(nodes, n_nodes, index), n_nodes, index, min_cosine
        )
        entries = _build_index_entries(nodes, pivots, dtype)
        is_linked = partial(
            _are_linked,
            component=dtype,
            min_shared=pivots.min_shared,
            min_cosine=min_cosine,
        )
        link_reports = compare_in_tiles(
            _build_inverted_lists(entries, index), is_linked
        ).union(report_core_links(entries, BLOCKING_KEYS))
        return keep(
            assign_clusters(members, nodes, link_reports).toDF(
                key, "n_links", "component_id"
            )
        )


def _normalize(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize the vectors. Prescaling by a power of two is exact and prevents the squares from overflowing."""
    vectors = vectors.astype(np.float64)
    scaled = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1]
    )
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def _normalize_and_pad(vectors: np.ndarray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.float32)
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = _normalize(vector)[:dim]
    return matrix


def _sample_vectors(
    nodes: DataFrame, n_nodes: int, index: PivotIndexConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bounded sample of normalized vectors and their scope hashes, in a deterministic random order."""
    sample_size = index.sample_size(n_nodes)
    sample_key = F.pmod(F.xxhash64(F.lit(index.seed), "fingerprint"), max(1, n_nodes))
    sample = (
        nodes.filter(sample_key < 2 * sample_size)
        .orderBy(sample_key, "fingerprint")
        .limit(sample_size)
    )
    vectors, scopes = (
        column.to_numpy()
        for column in sample.select("vector", F.xxhash64("scope")).toArrow().columns
    )
    return _normalize_and_pad(vectors, max(map(len, vectors), default=0)), scopes


def _pivot_assignment_column(pivots: Pivots, component: type) -> Column:
    """Build a struct for each ``vector`` with its ``packed`` elements, its nearest pivots in order (as an array and
    as bytes), the number of inverted lists it belongs to (``depth``), and its ``core``.
    """

    @F.arrow_udf(
        "packed binary, nearest array<int>, permutation binary, depth int, core int"
    )
    def assign_pivots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), VECTORS_PER_MATMUL):
                vectors = batch[start : start + VECTORS_PER_MATMUL].to_numpy(
                    zero_copy_only=False
                )
                assignments = pivots.describe(
                    _normalize_and_pad(vectors, pivots.points.shape[1])
                )
                fields = {
                    "packed": [
                        vector.astype(component).tobytes() for vector in vectors
                    ],
                    "nearest": list(assignments.nearest),
                    "permutation": [row.tobytes() for row in assignments.nearest],
                    "depth": pivots.depths(assignments),
                    "core": assignments.core,
                }
                yield pa.StructArray.from_arrays(fields.values(), list(fields))

    return assign_pivots("vector")


def _build_index_entries(
    nodes: DataFrame, pivots: Pivots, component: type
) -> DataFrame:
    """Materialize the nodes with their pivot assignments."""
    assignment = _pivot_assignment_column(pivots, component).alias("description")
    entries = nodes.select(
        "node", "copies", "scope", F.size("vector").alias("length"), assignment
    )
    return materialize(entries.select("*", "description.*").drop("description"))


def _build_inverted_lists(entries: DataFrame, index: PivotIndexConfig) -> DataFrame:
    """Return one row per node and ``pivot`` that indexes it. A ``bucket`` is one inverted list within one scope."""
    postings = entries.withColumn(
        "pivot", F.explode(F.slice("nearest", 1, "depth"))
    ).drop("nearest")
    return partition_into_blocks(
        postings, [*BLOCKING_KEYS, "pivot"], F.lit(1 / index.block_rows)
    ).drop(*BLOCKING_KEYS)


def _are_candidates(
    left: ColumnBatch, right: ColumnBatch, min_shared: int
) -> np.ndarray:
    """Return a mask of pairs that share enough pivots. Pairs in several lists count only under the lowest pivot id."""

    def get_earlier_pivots(batch: ColumnBatch, nearest: np.ndarray) -> list[np.ndarray]:
        is_earlier = (nearest < batch["pivot"][0]) & (
            np.arange(nearest.shape[1]) < batch["depth"][:, None]
        )
        return [row[mask] for row, mask in zip(nearest, is_earlier)]

    permutations = binaries_to_matrix(
        left["permutation"], np.int32
    ), binaries_to_matrix(right["permutation"], np.int32)
    is_duplicate_pair = (
        count_shared_tokens(*map(get_earlier_pivots, (left, right), permutations)) > 0
    )
    return (
        count_shared_tokens(*permutations) >= min(min_shared, permutations[0].shape[1])
    ) & ~is_duplicate_pair


def _are_linked(
    left: ColumnBatch,
    right: ColumnBatch,
    component: type,
    min_shared: int,
    min_cosine: float,
) -> np.ndarray:
    """Return a mask of candidate pairs whose cosine similarity is at least ``min_cosine``."""
    linked = _are_candidates(left, right, min_shared)
    left_mask = linked.any(axis=1)
    right_mask = linked.any(axis=0)
    cosines = (
        _normalize(binaries_to_matrix(left["packed"], component)[left_mask])
        @ _normalize(binaries_to_matrix(right["packed"], component)[right_mask]).T
    )
    linked[np.ix_(left_mask, right_mask)] &= cosines >= min_cosine
    return linked
