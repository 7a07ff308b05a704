"""Jobs that rank tracks, artists and albums by PageRank."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunerank.operators import graph
from tunerank.operators.documents import dedup_saved_ranks, track_attributes
from tunerank.operators.lineage import materialize, scratch_scope
from tunerank.operators.network import Network
from tunerank.operators.pagerank import (
    leading_eigenvalues,
    pagerank,
    rank_order,
    rank_variants,
    rank_walks,
)
from tunerank.operators.plain_steps import advance_ranks, trace_convergence
from tunerank.operators.relational import global_top_k, union_with_label
from tunerank.operators.walks import TELEPORT, Walk
from tunerank.plans.graphs import vertices_and_links
from tunerank.schemas import ENTITIES
from tunerank.sources.provenance import INPUT, Provenance, store_for
from tunerank.sources.rank_files import write_rank_pairs
from tunerank.sources.store import Sources, Store
from tunerank.sources.tables import read_edge_lists, read_table

# Relative change per iteration at which a rank is within about 2% of its converged value.
QUICK_TOLERANCE = 0.003


def rank_sources(
    provenance: Provenance, entity: str, teleport: float = TELEPORT
) -> Sources:
    return provenance.sources(INPUT + entity, teleport=teleport)


def compute_ranks(
    provenance: Provenance,
    entities: Sequence[str],
    teleport: float = TELEPORT,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Compute PageRank for the entities and overwrite their stored ranks. Pass ``rows`` to reuse loaded edge rows."""
    store = provenance.store
    sources = {
        entity: rank_sources(provenance, entity, teleport) for entity in entities
    }
    with scratch_scope(store.spark):
        rows = (
            read_edge_lists(store.spark, provenance.data_dir, entities)
            if rows is None
            else rows
        )
        ranks = materialize(pagerank(rows, teleport))
        for entity in entities:
            store.write_per_entity("ranks", ranks, [entity], sources=sources[entity])
    return union_with_label(
        {entity: store.read(f"ranks_{entity}") for entity in entities}
    )


def saved_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``saved_ranks`` input table, deduplicated to one rank per id so it is safe to join."""
    return materialize(dedup_saved_ranks(read_table(spark, data_dir, "saved_ranks")))


def read_stored_ranks(store: Store, entities: Sequence[str] = ENTITIES) -> DataFrame:
    """Read the stored ranks, deduplicated to one rank per id. Imported ranks are stored with their duplicates."""
    stored_ranks = union_with_label(
        {entity: store.read(f"ranks_{entity}") for entity in entities}
    )
    return dedup_saved_ranks(stored_ranks.withColumnRenamed("page_rank", "rank_value"))


def _load_track_network(spark: SparkSession, data_dir: str) -> Network:
    return Network.from_rows(read_edge_lists(spark, data_dir, ["tracks"]))


def rank_all_entities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    teleport: float = TELEPORT,
    rank_files: bool = False,
) -> DataFrame:
    """Rank tracks, artists and albums as three independent graphs, and store the ranks and the rejected rows.

    If ``rank_files`` is set, also export the ranks as JSON files of ``[value, id]`` pairs.
    """
    store = store_for(spark, data_dir, output_dir, *ENTITIES)
    edge_rows = read_edge_lists(spark, data_dir)
    provenance = Provenance(store, data_dir)
    ranks = compute_ranks(provenance, ENTITIES, teleport, edge_rows)
    if rank_files:
        with store.new_version(
            "rank_files",
            provenance.sources(*(f"ranks_{entity}" for entity in ENTITIES)),
        ) as folder:
            write_rank_pairs(ranks.withColumnRenamed("page_rank", "rank_value"), folder)
    flagged_rows = graph.with_rejection_reason(
        edge_rows, graph.unknown_neighbours(edge_rows)
    )
    store.write(
        "ignored_rows",
        flagged_rows.filter("reason IS NOT NULL").select("entity", "seq", "reason"),
    )
    return ranks


def ranks_load_or_compute(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    adopt: Sequence[str] = ("artists", "albums"),
) -> DataFrame:
    """Reuse each entity's stored ranks, even if stale, and compute only the missing ones.

    Entities in ``adopt`` that have no stored ranks are first imported from ``saved_ranks``.
    """
    store = Store(spark, output_dir)
    entities_to_import = [
        entity for entity in adopt if not store.has(f"ranks_{entity}")
    ]
    if entities_to_import:
        input_ranks = read_table(spark, data_dir, "saved_ranks").selectExpr(
            "entity", "id", "rank_value AS page_rank"
        )
        store.write_per_entity("ranks", input_ranks, entities_to_import)
    missing_entities = [
        entity for entity in ENTITIES if not store.has(f"ranks_{entity}")
    ]
    if missing_entities:
        compute_ranks(Provenance(store, data_dir), missing_entities)
    origin = F.when(F.col("entity").isin(missing_entities), "computed").otherwise(
        "saved"
    )
    return read_stored_ranks(store).withColumn("origin", origin)


def approx_track_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate track PageRank in less than half the iterations, accurately enough for the point score."""
    return pagerank(
        read_edge_lists(spark, data_dir, ["tracks"]), tol=QUICK_TOLERANCE
    ).drop("entity")


def top_ranked_entities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` tracks, artists and albums by PageRank, with their names."""
    edge_rows = read_edge_lists(spark, data_dir)
    top_ranks = F.broadcast(rank_order(pagerank(edge_rows), k))
    named_ranks = edge_rows.join(top_ranks, ["entity", "id"])
    return named_ranks.groupBy("entity", "rank_pos", "id", "page_rank").agg(
        F.max("name").alias("name")
    )


def pagerank_step(
    spark: SparkSession, data_dir: str, teleport: float = TELEPORT
) -> DataFrame:
    """Run one damped PageRank iteration on the current graphs, starting from the saved ranks."""
    vertices, links = vertices_and_links(spark, data_dir)
    initial_ranks = vertices.join(
        saved_ranks(spark, data_dir), ["entity", "id"], "left"
    )
    initial_ranks = initial_ranks.selectExpr(
        "entity", "id", "greatest(page_rank, 0D) AS value"
    )
    return advance_ranks(graph.transition_probabilities(links), initial_ranks, teleport)


def dominant_eigenvalue(
    spark: SparkSession, data_dir: str, teleport: float = TELEPORT
) -> DataFrame:
    """Compute each rank matrix's dominant eigenvalue, which shows the mass lost to smoothing and isolated nodes."""
    return leading_eigenvalues(
        Network.from_rows(read_edge_lists(spark, data_dir)), teleport
    )


def pagerank_convergence(
    spark: SparkSession, data_dir: str, teleport: float = TELEPORT
) -> DataFrame:
    """Trace how fast each graph's ranks converge under plain power iteration."""
    return trace_convergence(
        Network.from_rows(read_edge_lists(spark, data_dir)), teleport
    )


def pagerank_teleport_sweep(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (10, 15, 30)
) -> DataFrame:
    """Rank tracks with several teleport probabilities to measure the ranking's sensitivity to that parameter."""
    walks = {percent: Walk(teleport=percent / 100) for percent in percents}
    return rank_variants(
        _load_track_network(spark, data_dir), walks, "teleport_percent"
    )


def artist_related_tracks(
    spark: SparkSession, data_dir: str, artists: int = 5, k: int = 10
) -> DataFrame:
    """For each of the most requested artists, return the top ``k`` tracks of other artists by personalised PageRank."""
    track_artists = materialize(
        track_attributes(read_table(spark, data_dir, "tracks")).selectExpr(
            "id", "artists AS owner"
        )
    )
    requests = read_table(spark, data_dir, "search_requests").filter(
        "artist IS NOT NULL"
    )
    request_counts = requests.groupBy("artist").agg(
        F.count_distinct("request_id").alias("requests")
    )
    known_artists = request_counts.join(
        track_artists.selectExpr("owner AS artist").distinct(), "artist", "left_semi"
    )
    top_artists = F.broadcast(
        materialize(
            global_top_k(known_artists, [F.desc("requests"), "artist"], artists, "seed")
        )
    )

    seeds = track_artists.join(top_artists, F.expr("owner = artist")).select(
        "id", "seed"
    )
    walks = {seed: Walk(seeds=f"seed <=> {seed}") for seed in range(artists)}
    scores = rank_variants(
        _load_track_network(spark, data_dir).with_node_columns(seeds), walks, "seed"
    )
    related = (
        scores.filter("page_rank > 0")
        .join(top_artists, "seed")
        .join(track_artists, "id")
        .filter("NOT owner <=> artist")
    )
    return rank_order(related, k, "artist", "track_pos").selectExpr(
        "artist", "track_pos", "id", "page_rank AS score"
    )


def refresh_track_ranks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the update feed into the stored track graph, overwrite the stored ranks and return old and new ranks.

    The graph is first built from ``tracks`` if none is stored, or if the ranks have since been computed from a
    different edge list. Edges to unknown tracks are retained and take effect once those tracks are added. The stored
    ranks warm-start the new computation.
    """
    store = Store(spark, output_dir)
    provenance = Provenance(store, data_dir)
    ranks_version = store.current("ranks_tracks")
    graph_version = store.current("track_graph")
    updates = union_with_label({"tracks": read_table(spark, data_dir, "track_updates")})
    rank_inputs = {
        name: stamp
        for name, stamp in (ranks_version and ranks_version.sources or {}).items()
        if name.startswith(INPUT)
    }
    if graph_version and graph_version.was_built_from(rank_inputs):
        sources = graph_version.sources
        vertices, pairs = (
            store.parts("track_graph").read(name) for name in ("vertices", "pairs")
        )
    else:
        sources = rank_sources(provenance, "tracks")
        edge_rows = read_edge_lists(spark, data_dir, ["tracks"])
        vertices = materialize(graph.graph_vertices(edge_rows))
        pairs = materialize(graph.pair_weights(graph.project_edges(edge_rows)))
    if not ranks_version:
        initial_ranks = rank_walks(Network.from_pairs(vertices, pairs), [Walk()])
        store.write(
            "ranks_tracks",
            initial_ranks.select("id", "page_rank"),
            sources=None if graph_version else sources,
        )
    old_ranks = materialize(read_stored_ranks(store, ["tracks"]).drop("entity"))

    with store.new_parts("track_graph", sources, stamp=uuid.uuid4().hex) as parts:
        network = Network.from_pairs(
            parts.write(
                "vertices", vertices.union(graph.graph_vertices(updates)).distinct()
            ),
            parts.write("pairs", graph.upsert_pair_weights(pairs, updates)),
        )
    network = network.with_node_columns(
        old_ranks.withColumnRenamed("page_rank", "old_rank")
    )
    rank_changes = materialize(
        rank_walks(network, [Walk("new_rank", start="old_rank")]).select(
            "id", "old_rank", "new_rank"
        )
    )
    new_ranks = rank_changes.selectExpr("id", "new_rank AS page_rank")
    store.write("ranks_tracks", new_ranks, sources=provenance.sources("track_graph"))
    return rank_changes


JOBS = (
    rank_all_entities,
    ranks_load_or_compute,
    approx_track_ranks,
    top_ranked_entities,
    pagerank_step,
    dominant_eigenvalue,
    pagerank_convergence,
    pagerank_teleport_sweep,
    artist_related_tracks,
    refresh_track_ranks,
)
