"""Streaming jobs that incrementally update edge tables.

Late data must not be dropped, so these streams set no watermark and keep deduplication state for every key
in RocksDB.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunerank.operators.documents import UPDATE_ORDER
from tunerank.operators.graph import PAIR, project_edges, unordered_pair
from tunerank.operators.playlists import count_shared_playlists, track_members
from tunerank.sources.store import Store
from tunerank.streaming.batch_table import BatchTable
from tunerank.streaming.feeds import read_feed, process_available_batches


def stream_edge_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest weight of each undirected track pair from the update feed."""
    store = Store(spark, output_dir)
    edges_df = project_edges(read_feed(spark, data_dir, "track_updates"))
    versioned_weight = F.struct(*UPDATE_ORDER, "weight").alias("newest")
    updates_df = edges_df.select(
        "update_id", *unordered_pair("src", "dst"), versioned_weight
    ).dropDuplicates(["update_id"])
    updates_df = updates_df.selectExpr(*PAIR, "newest", "1L AS update_count")

    def aggregate_updates(df: DataFrame) -> DataFrame:
        return df.groupBy(*PAIR).agg(
            F.max("newest").alias("newest"), F.sum("update_count").alias("update_count")
        )

    weights_table = BatchTable(
        store, "live_edge_weights", updates_df.schema, aggregate_updates
    )
    process_available_batches(
        updates_df,
        store,
        "edge_weights",
        lambda batch_df, batch_id: weights_table.add(
            batch_id, aggregate_updates(batch_df)
        ),
    )
    return weights_table.read().select(
        *PAIR, "newest.weight", "newest.update_id", "update_count"
    )


def stream_playlist_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the shared-playlist count of each track pair as tracks are added to playlists."""
    store = Store(spark, output_dir)
    members_df = track_members(read_feed(spark, data_dir, "playlist_entries"))

    def sum_pair_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*PAIR).agg(F.sum("pl_count").alias("pl_count"))

    members_table = BatchTable(
        store, "live_playlist_members", members_df.schema, keys=["playlist_id"]
    )
    counts_table = BatchTable(
        store,
        "live_playlist_edges",
        "id_low string, id_high string, pl_count bigint",
        sum_pair_counts,
    )

    def update_pair_counts(new_members_df: DataFrame, batch_id: int) -> None:
        existing_df = members_table.read(
            before=batch_id, matching=new_members_df.select("playlist_id")
        )
        counts_table.add(
            batch_id,
            count_shared_playlists(
                members_table.add(batch_id, new_members_df), existing_df
            ),
        )

    process_available_batches(members_df, store, "playlist_edges", update_pair_counts)
    return counts_table.read()


JOBS = (stream_edge_weights, stream_playlist_edges)
