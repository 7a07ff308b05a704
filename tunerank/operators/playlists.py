"""Playlist co-occurrence graphs: an edge between two keys is weighted by the number of playlists containing both."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunerank.operators.graph import (
    PAIR,
    SMOOTHING,
    assign_node_ids,
    symmetrize_edges,
    unordered_pair,
)
from tunerank.operators.lineage import materialize
from tunerank.operators.network import Network, with_retention
from tunerank.operators.relational import union_with_label
from tunerank.operators.tiles import TiledJoin


def track_members(entries: DataFrame) -> DataFrame:
    """Return distinct ``(entity, playlist_id, id)`` rows for tracks on playlists. Supports streaming DataFrames."""
    tracks = (
        entries.filter("track_id IS NOT NULL")
        .selectExpr("playlist_id", "track_id AS id")
        .dropDuplicates()
    )
    return union_with_label({"tracks": tracks})


def artist_album_members(entries: DataFrame, documents: DataFrame) -> DataFrame:
    """Return distinct ``(entity, playlist_id, id)`` rows for the artists and albums whose tracks are on playlists."""
    track_lookup = materialize(
        documents.selectExpr("id AS track_id", "artists", "albums")
    )
    members = entries.join(track_lookup, "track_id").unpivot(
        "playlist_id", ["artists", "albums"], "entity", "id"
    )
    return (
        members.filter("id IS NOT NULL")
        .select("entity", "playlist_id", "id")
        .distinct()
    )


def count_shared_playlists(
    members: DataFrame, existing_members: DataFrame | None = None
) -> DataFrame:
    """Return ``(entity, id_low, id_high, pl_count)`` for each pair of keys that co-occur on a playlist.

    ``existing_members`` holds other members whose co-occurrences with each other are already counted; if given, only
    the increment is returned. Every pair is part of the output, so none can be pruned. Long playlists are split into
    tiles, and each task pre-aggregates its pairs before the shuffle.
    """
    members = materialize(members)
    partners = members.selectExpr(
        "entity", "playlist_id", "id AS partner", "true AS is_new"
    )
    if existing_members is not None:
        partners = partners.union(
            materialize(existing_members).selectExpr(
                "entity", "playlist_id", "id", "false"
            )
        )
    pairs = (
        TiledJoin(members, partners, ["entity", "playlist_id"])
        .rows()
        .filter("NOT is_new OR id < partner")
    )
    return pairs.groupBy("entity", *unordered_pair("id", "partner")).agg(
        F.count("*").alias("pl_count")
    )


def playlist_edges(members: DataFrame) -> DataFrame:
    """Return the edge list ``(entity, id, id_2, pl_count)``, with both directions of each pair."""
    edges = symmetrize_edges(
        count_shared_playlists(members).select("entity", *PAIR, "pl_count")
    )
    return edges.selectExpr("entity", "src AS id", "dst AS id_2", "pl_count")


def playlist_network(members: DataFrame, smoothing: float = SMOOTHING) -> Network:
    """Build the track network defined by ``playlist_edges`` without enumerating track pairs.

    Rank flows from a track to its playlists, then from each playlist to all its tracks. A negative self-loop cancels
    the flow back to the source track. Each step therefore costs two passes over the entries, whatever the playlist size.
    """
    members = materialize(members.selectExpr("id", "string(playlist_id) AS playlist"))
    lengths = (
        members.groupBy(F.col("playlist").alias("id"))
        .agg(F.count("*").alias("length"))
        .filter("length > 1")
    )
    tracks = members.selectExpr("id", "0L AS length").distinct()
    all_nodes = assign_node_ids(
        union_with_label({"tracks": tracks, "playlists": lengths})
    )
    nodes = all_nodes.filter("entity = 'tracks'").drop("length")
    relay_nodes = all_nodes.filter("entity = 'playlists'").selectExpr(
        "id AS playlist", "node AS relay", "length"
    )

    memberships = materialize(
        members.join(nodes, "id")
        .join(relay_nodes, "playlist")
        .select("node", "relay", "length")
    )
    totals = memberships.groupBy("node").agg(
        F.expr("sum(length - 1) AS weight_sum"), F.count("*").alias("playlists")
    )
    nodes = with_retention(nodes, totals, smoothing)
    gather_edges = memberships.join(nodes, "node").selectExpr(
        "node", "relay AS dst", "1 / divisor AS probability"
    )
    scatter_edges = memberships.selectExpr(
        "relay AS node", "node AS dst", "1D AS probability"
    )
    self_loops = nodes.filter("playlists > 0").selectExpr(
        "node", "node AS dst", "-playlists / divisor AS probability"
    )
    return Network(nodes, scatter_edges.union(self_loops), gather_edges)
