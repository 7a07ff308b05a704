"""Exact Jaccard links within groups of sets that share a centre but are too far from it to guarantee a match.

Each set is encoded as its symmetric difference from the centre, which preserves the symmetric difference between any
two sets. Tokens that occur in only one difference never contribute to an overlap, so only their count is stored. The
result is the set's profile, usually much smaller than the set. Sets with equal profiles have the same similarity to
any third set, so they are deduplicated and only one representative is compared. Templated documents produce few
distinct profiles, however many documents there are.

Counting links still compares all pairs of distinct profiles, but a block holds many more profiles than full sets.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunerank.llm.links import (
    MAX_BLOCK_TOKENS,
    ROW_BYTES,
    ColumnBatch,
    compare_in_tiles,
    report_core_links,
    partition_by_neighbourhood,
    count_shared_tokens,
    expand_cores,
)
from tunerank.operators.lineage import materialize, materialize_counted
from tunerank.operators.relational import broadcast_if_small

PROFILE_COLUMNS = ("root", "core", "home", "size", "distance", "difference")

# Number of profiles a block can hold in place of one full set.
PROFILES_PER_SET = 16


@dataclass(frozen=True)
class ProfileComparison:
    """Links sets whose Jaccard similarity is at least ``threshold``.

    Disabling ``count_links`` gives the same connected components but undercounts links.
    """

    threshold: float
    sets_per_block: int
    count_links: bool

    def reports(
        self, members: DataFrame, sets: DataFrame, neighbourhoods: DataFrame | None
    ) -> DataFrame:
        """Return ``(node, links, anchor)`` rows like ``compare_in_tiles``, including links within cores.

        ``members`` has one row per ``node``, with its ``root``, ``copies``, ``size``, ``core`` and ``home``. ``sets``
        has each node's ``shingles`` and the ``centre`` of its root, and may contain duplicate nodes.
        """
        member_profiles = _build_profiles(members, sets)
        aggregations = F.min("node").alias("node"), F.sum("copies").alias("copies")
        profiles = materialize(
            member_profiles.groupBy("profile", *PROFILE_COLUMNS).agg(*aggregations)
        )

        n_unshared = F.col("distance") - F.size("difference")
        are_linked = (F.col("size") - n_unshared) / (
            F.col("size") + n_unshared
        ) >= self.threshold
        leaders = profiles.select(
            "profile",
            F.col("node").alias("leader"),
            F.when(are_linked, F.col("copies")).alias("linked_copies"),
        )
        node_leaders = member_profiles.select("profile", "node", "copies").join(
            leaders, "profile"
        )
        if neighbourhoods is not None:
            leader_anchors = neighbourhoods.join(node_leaders, "node").selectExpr(
                "leader AS node", "anchor"
            )
            neighbourhoods = materialize(leader_anchors.distinct())

        link_reports = materialize(
            self._compare(profiles.drop("profile"), neighbourhoods)
        )
        totals = materialize(
            link_reports.groupBy(F.col("node").alias("leader")).agg(
                F.sum("links").alias("links")
            )
        )
        link_counts = node_leaders.join(totals, "leader", "left").selectExpr(
            "node",
            "coalesce(links, 0) + coalesce(linked_copies - copies, 0) AS links",
            "leader AS anchor",
        )
        return link_counts.filter("links > 0").union(
            link_reports.selectExpr("node", "0L AS links", "anchor")
        )

    def _compare(
        self, profiles: DataFrame, neighbourhoods: DataFrame | None
    ) -> DataFrame:
        rows_per_block = self.sets_per_block * PROFILES_PER_SET
        load = F.expr(
            f"greatest(1 / {rows_per_block}, least(size(difference) / {MAX_BLOCK_TOKENS}, 1))"
        )
        is_similar = partial(_are_similar, threshold=self.threshold)
        if not self.count_links:
            profiles = expand_cores(profiles, ["root"], load, is_similar)
        blocks = partition_by_neighbourhood(profiles, neighbourhoods, load).drop(
            "root", "home"
        )
        return compare_in_tiles(blocks, is_similar).union(
            report_core_links(profiles, ["root"])
        )


def _are_similar(left: ColumnBatch, right: ColumnBatch, threshold: float) -> np.ndarray:
    # Tokens outside the symmetric difference are in both sets, so |A & B| = (|A| + |B| - |A ^ B|) / 2.
    left_half, right_half = (
        (side["size"] - side["distance"]) / 2 for side in (left, right)
    )
    intersection = count_shared_tokens(left["difference"], right["difference"])
    intersection += left_half[:, None] + right_half
    return (
        intersection / (left["size"][:, None] + right["size"] - intersection)
        >= threshold
    )


def _build_profiles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each member with its ``distance`` from the centre, the ``difference`` tokens it shares with at least
    one other member, and a ``profile`` hash of the profile columns.
    """

    def symmetric_difference(*sides: pa.Scalar) -> np.ndarray:
        return np.setxor1d(
            *(np.frombuffer(side.as_py(), np.int64) for side in sides),
            assume_unique=True,
        )

    @F.arrow_udf("array<long>")
    def difference(shingles: pa.Array, centres: pa.Array) -> pa.Array:
        return pa.array(
            list(map(symmetric_difference, shingles, centres)), pa.list_(pa.int64())
        )

    differences = materialize(
        sets.select(
            "root", "node", difference("shingles", "centre").alias("tokens")
        ).distinct()
    )
    tokens = differences.selectExpr("root", "node", "explode(tokens) AS token")
    token_counts = tokens.groupBy("root", "token").count()
    shared, n_shared = materialize_counted(
        token_counts.filter("count > 1").drop("count")
    )
    shared_tokens = tokens.join(
        broadcast_if_small(shared, n_shared * ROW_BYTES), ["root", "token"], "left_semi"
    )
    shared_by_node = shared_tokens.groupBy("node").agg(
        F.sort_array(F.collect_list("token")).alias("difference")
    )

    distances = differences.selectExpr("node", "size(tokens) AS distance")
    profiles = members.join(distances, "node").join(shared_by_node, "node", "left")
    profiles = profiles.withColumn("difference", F.coalesce("difference", F.array()))
    digest = F.unhex(F.md5(F.to_json(F.struct(*PROFILE_COLUMNS))))
    return materialize(
        profiles.select(digest.alias("profile"), "node", "copies", *PROFILE_COLUMNS)
    )
