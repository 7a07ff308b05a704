"""Jobs that derive graphs from raw playlists."""

from pyspark.sql import DataFrame, SparkSession

from tunerank.operators.documents import track_attributes
from tunerank.operators.lineage import materialize
from tunerank.operators.pagerank import rank_walks
from tunerank.operators.playlists import (
    artist_album_members,
    playlist_edges,
    playlist_network,
    track_members,
)
from tunerank.operators.relational import union_with_label
from tunerank.operators.walks import TELEPORT, Walk
from tunerank.sources.provenance import store_for
from tunerank.sources.tables import read_table


def playlist_track_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the track co-occurrence edge list, weighted by the number of shared playlists."""
    store = store_for(spark, data_dir, output_dir, "playlist_entries")
    edges = playlist_edges(
        track_members(read_table(spark, data_dir, "playlist_entries"))
    )
    return store.write("playlist_edges_tracks", edges.drop("entity"))


def playlist_artist_album_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the artist and album edge lists from playlists and the track catalogue."""
    store = store_for(spark, data_dir, output_dir, "playlist_entries", "tracks")
    documents = track_attributes(read_table(spark, data_dir, "tracks"))
    edges = playlist_edges(
        artist_album_members(read_table(spark, data_dir, "playlist_entries"), documents)
    )
    return union_with_label(
        store.write_per_entity(
            "playlist_edges", materialize(edges), ["artists", "albums"]
        )
    )


def playlist_pagerank(
    spark: SparkSession, data_dir: str, teleport: float = TELEPORT
) -> DataFrame:
    """Compute track PageRank directly from playlists. Cost scales with playlist entries rather than track pairs."""
    graph = playlist_network(
        track_members(read_table(spark, data_dir, "playlist_entries"))
    )
    return rank_walks(graph, [Walk(teleport=teleport)]).select("id", "page_rank")


JOBS = (playlist_track_edges, playlist_artist_album_edges, playlist_pagerank)
