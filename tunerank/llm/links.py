"""Shared utilities for similarity joins: exact deduplication, tiled comparison of buckets, and clustering.

Links are never stored as pairs. For each of its rows, a tile (a pair of blocks) reports a link count and one row
that it is connected to, so every DataFrame here scales with the rows compared rather than the pairs among them.

A large group of near-duplicates would still take quadratic work, so a join may mark a ``core``: rows known to be
linked because all are close to one centre. Their links are counted by aggregation, and they are compared only with
rows outside the core. If link counts are not needed, a core may be any already connected rows, which one linear pass
can find. A long chain has no centre, so its rows are compared only with the blocks that contain their neighbours.
"""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunerank.llm.arrays import lengths_to_offsets, offsets_to_parent_indices
from tunerank.operators.lineage import (
    materialize,
    materialize_counted,
    materialize_measured,
    scratch_scope,
)

ColumnBatch = dict[str, np.ndarray]

NO_CORE = -1

TILE_KEYS = ("bucket", "low_block", "high_block")
TOKENS_PER_MATMUL = 4096
TILES_PER_REPORT = 256
CELLS_PER_BLOCK = 8
MAX_BLOCK_TOKENS = 1_000_000
MAX_MATRIX_SIDE = 768

# A group is loose if its non-core rows fill more than this many blocks.
LOOSE_GROUP_BLOCKS = 2

# Estimated broadcast size of a row with a few numeric columns.
ROW_BYTES = 64


def deduplicate_by_fingerprint(members: DataFrame, *payload_cols: str) -> DataFrame:
    """Return one row per non-null ``fingerprint``, to be materialized: a unique ``node`` ID, the number of ``copies``,
    their ``first_id``, and ``payload_cols`` from an arbitrary copy. Each task shuffles one row per group, however large.
    """
    sample = F.first(F.struct(*payload_cols)).alias("sample")
    groups = members.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    deduplicated = groups.agg(
        F.count("*").alias("copies"), F.min("id").alias("first_id"), sample
    )
    return deduplicated.select(
        F.monotonically_increasing_id().alias("node"),
        "fingerprint",
        "copies",
        "first_id",
        "sample.*",
    )


def partition_into_blocks(
    df: DataFrame, group_keys: Sequence[str], load: Column
) -> DataFrame:
    """Partition each group of a materialized DataFrame into blocks for ``compare_in_tiles``.

    ``load`` is the fraction of a block that a row occupies. A group's largest core gets dedicated trailing blocks,
    which are paired only with the preceding blocks. If there are no preceding blocks, its rows are dropped.
    """
    return _assign_blocks(df, group_keys, load).filter("partners > 0")


def partition_by_neighbourhood(
    df: DataFrame, neighbourhoods: DataFrame | None, load: Column
) -> DataFrame:
    """Partition by ``root`` like ``partition_into_blocks``, but limit comparisons for rows with a ``home`` anchor.

    Such a row can only link to nodes that share an ``anchor`` with it in ``neighbourhoods``; its ``home`` is one of
    those anchors. Neighbourhoods must be bounded in size. These rows get dedicated blocks, numbered downwards from
    -1, and are assigned in cells that co-locate neighbours. ``visits`` lists the additional blocks that a row must be
    compared with as a result. ``neighbourhoods`` may be None if no row has a ``home``.
    """
    if neighbourhoods is None:
        return partition_into_blocks(df, ["root"], load)
    local_rows = df.filter("home IS NOT NULL")
    block_counts = materialize(
        local_rows.groupBy("root").agg(F.ceil(F.sum(load)).alias("blocks"))
    )
    cell = F.pmod(
        F.xxhash64("node"),
        F.ceil(CELLS_PER_BLOCK * F.sum(load).over(Window.partitionBy("home"))),
    )
    local_blocks = (
        local_rows.withColumn("cell", cell)
        .join(block_counts, "root")
        .selectExpr(
            *df.columns,
            "-1 - pmod(xxhash64(home, cell), blocks) AS block",
            "0L AS partners",
        )
    )
    group_blocks = _assign_blocks(df.filter("home IS NULL"), ["root"], load).drop(
        "bucket"
    )
    assignments = materialize(
        local_blocks.unionByName(group_blocks).withColumn("bucket", F.col("root"))
    )

    members = neighbourhoods.join(assignments.select("node", "block"), "node")
    anchor_blocks = members.selectExpr("anchor", "block AS other").distinct()
    block_pairs = members.join(anchor_blocks, "anchor").filter(
        "least(block, other) < 0"
    )
    neighbour_blocks = block_pairs.groupBy("node").agg(
        F.collect_set("other").alias("visits")
    )
    return assignments.join(neighbour_blocks, "node", "left").filter(
        "partners > 0 OR visits IS NOT NULL"
    )


def _assign_blocks(df: DataFrame, group_keys: Sequence[str], load: Column) -> DataFrame:
    core_loads = df.groupBy(*group_keys, "core").agg(F.sum(load).alias("load"))
    largest_core = F.expr(
        f"max(IF(core = {NO_CORE}, NULL, struct(load, core))) AS largest"
    )
    block_counts = (
        core_loads.groupBy(*group_keys)
        .agg(F.sum("load").alias("load"), largest_core)
        .selectExpr(
            *group_keys,
            "monotonically_increasing_id() AS bucket",
            "largest.core AS largest_core",
            "ceil(coalesce(largest.load, 0)) AS core_blocks",
            "ceil(load - coalesce(largest.load, 0)) AS blocks",
        )
    )
    return df.join(materialize(block_counts), list(group_keys)).selectExpr(
        *df.columns,
        "bucket",
        "IF(core = largest_core, blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), blocks)) AS block",
        "IF(core = largest_core, blocks, blocks + core_blocks) AS partners",
    )


def partner_blocks(df: DataFrame) -> Column:
    """Return the blocks each row is compared with: the first ``partners`` blocks, plus any listed in ``visits``."""
    leading_blocks = F.expr("IF(partners > 0, sequence(0, partners - 1), array())")
    return (
        F.concat(leading_blocks, F.coalesce("visits", F.array()))
        if "visits" in df.columns
        else leading_blocks
    )


def report_core_links(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Report links within each core as ``compare_in_tiles`` would. ``df`` must be materialized, with one row per node."""
    members = df.filter(f"core <> {NO_CORE}")
    cores = members.groupBy(*group_keys, "core").agg(
        F.sum("copies").alias("total"), F.min("node").alias("anchor")
    )
    joined = members.join(materialize(cores), [*group_keys, "core"])
    return joined.selectExpr("node", "total - copies AS links", "anchor").filter(
        "links > 0"
    )


def compare_in_tiles(
    df: DataFrame, is_linked: Callable[[ColumnBatch, ColumnBatch], np.ndarray]
) -> DataFrame:
    """Return ``(node, links, anchor)`` for each tile in which a node is linked to a node outside its core.

    ``df`` must have ``bucket``, ``block``, ``node``, ``copies`` and ``core`` columns, plus whatever ``is_linked``
    needs to build an adjacency matrix for two blocks. Each row is replicated to one tile per entry in
    ``partner_blocks``, so a bucket of any size is distributed across tasks. ``links`` is the sum of ``copies`` over
    directly linked nodes, and ``anchor`` is the smallest connected node within the tile.
    """

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tile_links = (
            _compute_tile_links(tile, is_linked) for tile in _iter_tiles(batches)
        )
        while chunk := list(itertools.islice(tile_links, TILES_PER_REPORT)):
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*chunk)],
                ["node", "links", "anchor"],
            )

    exploded = df.withColumn("other", F.explode(partner_blocks(df)))
    tiled = exploded.selectExpr(
        "*", "least(block, other) AS low_block", "greatest(block, other) AS high_block"
    )
    # An explicit partition count prevents AQE from coalescing partitions: these rows are small but expensive to process.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        tiled.drop("partners", "visits", "other")
        .repartition(n_partitions, *TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "node")
    )
    return ordered.mapInArrow(compare_partition, "node long, links long, anchor long")


def find_loose_groups(
    df: DataFrame, group_keys: Sequence[str], load: Column
) -> DataFrame | None:
    """Return the keys of groups whose non-core rows exceed ``LOOSE_GROUP_BLOCKS`` blocks, or None if there are none."""
    non_core_loads = (
        df.filter(f"core = {NO_CORE}")
        .groupBy(*group_keys)
        .agg(F.sum(load).alias("load"))
    )
    loose_groups, n_loose = materialize_counted(
        non_core_loads.filter(f"load > {LOOSE_GROUP_BLOCKS}").select(*group_keys)
    )
    return loose_groups if n_loose else None


def expand_cores(
    df: DataFrame,
    group_keys: Sequence[str],
    load: Column,
    is_linked: Callable[[ColumnBatch, ColumnBatch], np.ndarray],
) -> DataFrame:
    """Expand the cores of a materialized DataFrame, for comparisons that need connectivity but not link counts.

    Every row in a loose group is compared with the group's first block, which takes linear work. Each component formed
    by these links and the existing cores becomes one core, since comparing its rows again would add no connectivity.
    """
    if (loose_groups := find_loose_groups(df, group_keys, load)) is None:
        return df
    blocks = partition_into_blocks(
        df.join(loose_groups, list(group_keys), "left_semi"), group_keys, load
    )
    paired_with_first = blocks.withColumn(
        "partners", F.expr("IF(block = 0, partners, 1)")
    )
    cores = find_connected_components(
        compare_in_tiles(paired_with_first, is_linked).union(
            report_core_links(df, group_keys)
        )
    ).toDF("node", "core")
    return materialize(
        df.drop("core").join(cores, "node", "left").fillna(NO_CORE, ["core"])
    )


def count_shared_tokens(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the intersection size of each left and right set, by multiplying indicator matrices in chunks."""
    tokens = np.concatenate([*left, *right])
    set_indices = offsets_to_parent_indices(
        lengths_to_offsets([len(token_set) for token_set in (*left, *right)])
    )
    order = np.argsort(tokens)
    tokens = tokens[order]
    set_indices = set_indices[order]
    equals_previous = np.concatenate(([False], tokens[1:] == tokens[:-1], [False]))[
        : len(tokens) + 1
    ]
    is_shared = equals_previous[:-1] | equals_previous[1:]
    col_indices = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    set_indices = set_indices[is_shared]

    counts = np.zeros((len(left), len(right)))
    n_cols = col_indices.max(initial=-1) + 1
    for start in range(0, n_cols, TOKENS_PER_MATMUL):
        chunk = slice(*np.searchsorted(col_indices, [start, start + TOKENS_PER_MATMUL]))
        indicator = np.zeros(
            (len(left) + len(right), min(TOKENS_PER_MATMUL, n_cols - start)), np.float32
        )
        indicator[set_indices[chunk], col_indices[chunk] - start] = 1
        counts += indicator[: len(left)] @ indicator[len(left) :].T
    return counts


def find_connected_components(link_reports: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every ``node`` connected to another by an ``anchor``.

    ``root`` is the smallest node in the component. Alternates the large-star and small-star steps of Kiveris et al.
    (2014) until every component is a star. Skew from high-degree nodes is handled by partial aggregation and by
    joining against a materialized DataFrame, which lets AQE split the skewed partitions.
    """
    with scratch_scope(link_reports.sparkSession) as keep:
        edges = link_reports.filter("anchor < node").selectExpr(
            "node AS high", "anchor AS low"
        )
        for step in itertools.cycle((_small_star, _large_star)):
            edges = materialize(edges.distinct())
            endpoints = edges.selectExpr(
                "inline(array(struct(high AS node, low), struct(low AS node, NULL AS low)))"
            )
            degrees = endpoints.groupBy("node").agg(
                F.min("low").alias("root"), F.count("*").alias("degree")
            )
            min_neighbours, stats = materialize_measured(
                degrees, unsettled="count_if(root IS NOT NULL AND degree > 1)"
            )
            if not stats["unsettled"]:
                return keep(
                    min_neighbours.selectExpr("node", "coalesce(root, node) AS root")
                )
            edges = step(edges, min_neighbours)


def assign_clusters(
    members: DataFrame, nodes: DataFrame, link_reports: DataFrame
) -> DataFrame:
    """Return ``(id, n_links, class_id)`` for every member. ``link_reports`` must count each link exactly once.

    Exact duplicates are linked to each other. A member with a null fingerprint forms a singleton cluster.
    """
    link_reports = materialize(link_reports)
    link_counts = link_reports.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = link_counts.join(find_connected_components(link_reports), "node")
    clustered_nodes = materialize(
        nodes.join(linked_nodes, "node", "left")
        .selectExpr(
            "fingerprint",
            "first_id",
            "coalesce(root, node) AS root",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    cluster_ids = materialize(
        clustered_nodes.groupBy("root").agg(F.min("first_id").alias("class_id"))
    )
    # Salt null fingerprints to avoid join skew. The placeholder keys never match a real fingerprint.
    salted = members.selectExpr(
        "id", "coalesce(fingerprint, binary(string(hash(id)))) AS fingerprint"
    )
    joined = salted.join(
        clustered_nodes.join(cluster_ids, "root"), "fingerprint", "left"
    )
    return joined.selectExpr(
        "id", "coalesce(n_links, 0) AS n_links", "coalesce(class_id, id) AS class_id"
    )


def _large_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    return edges.join(lowest, F.col("low") == F.col("node")).selectExpr(
        "high", "coalesce(root, low) AS low"
    )


def _small_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(lowest, F.col("high") == F.col("node"))
    return joined.selectExpr("IF(low = root, high, low) AS high", "root AS low")


def _select_rows(batch: ColumnBatch, selection: slice | np.ndarray) -> ColumnBatch:
    return {name: column[selection] for name, column in batch.items()}


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Yield the tiles of a sorted partition. Most are tiny, so the overhead of one UDF call per tile would dominate."""
    partial_tile = None
    for batch in batches:
        rows = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        if partial_tile:
            rows = {
                name: np.concatenate((partial_tile[name], column))
                for name, column in rows.items()
            }
        starts = [
            0,
            *1
            + np.flatnonzero(
                np.any(
                    [rows[name][1:] != rows[name][:-1] for name in TILE_KEYS], axis=0
                )
            ),
        ]
        yield from (
            _select_rows(rows, slice(start, stop))
            for start, stop in itertools.pairwise(starts)
        )
        partial_tile = _select_rows(rows, slice(starts[-1], None))
    if partial_tile:
        yield partial_tile


def _compute_tile_links(
    tile: ColumnBatch, is_linked: Callable[[ColumnBatch, ColumnBatch], np.ndarray]
) -> tuple[np.ndarray, ...]:
    tile = _select_rows(
        tile, np.concatenate(([True], tile["node"][1:] != tile["node"][:-1]))
    )
    nodes, copies = tile["node"], tile["copies"]
    left, right = (
        np.flatnonzero(tile["block"] == tile[side][0])
        for side in ("low_block", "high_block")
    )
    if not (len(left) and len(right)):
        return nodes[:0], nodes[:0], nodes[:0]

    link_counts = np.zeros(len(nodes), np.int64)
    anchors = np.arange(len(nodes))
    for left_indices, right_indices in _iter_linked_pairs(tile, left, right, is_linked):
        src = np.concatenate((left_indices, right_indices))
        dst = np.concatenate((right_indices, left_indices))
        link_counts += np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
        anchors = _merge_components(anchors, src, dst)
    return (
        nodes[link_counts > 0],
        link_counts[link_counts > 0],
        nodes[anchors[link_counts > 0]],
    )


def _iter_linked_pairs(
    tile: ColumnBatch,
    left: np.ndarray,
    right: np.ndarray,
    is_linked: Callable[[ColumnBatch, ColumnBatch], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each linked pair once, skipping same-core pairs. Chunking bounds the matrix size."""
    chunks = (
        np.array_split(side, math.ceil(len(side) / MAX_MATRIX_SIDE))
        for side in (left, right)
    )
    is_same_block = left[0] == right[0]
    for left_indices, right_indices in itertools.product(*chunks):
        if is_same_block and left_indices[0] > right_indices[0]:
            continue
        adjacency = is_linked(
            _select_rows(tile, left_indices), _select_rows(tile, right_indices)
        )
        left_cores = tile["core"][left_indices, None]
        adjacency &= (left_cores == NO_CORE) | (
            left_cores != tile["core"][right_indices]
        )
        if left_indices[0] == right_indices[0]:
            adjacency &= left_indices[:, None] < right_indices
        rows, columns = np.nonzero(adjacency)
        yield left_indices[rows], right_indices[columns]


def _merge_components(
    anchors: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components along new edges (listed in both directions) and return each row's smallest connected index."""
    while (is_unmerged := anchors[src] != anchors[dst]).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(anchors, anchors[src], anchors[dst])
        while (anchors != (compressed := anchors[anchors])).any():
            anchors = compressed
    return anchors
