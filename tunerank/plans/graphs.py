"""Jobs that build and inspect the track, artist and album graphs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunerank.operators import graph
from tunerank.operators.components import connected_components
from tunerank.operators.lineage import materialize
from tunerank.operators.relational import union_with_label, top_k
from tunerank.schemas import ENTITIES
from tunerank.sources.tables import read_edge_lists, read_table

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def vertices_and_links(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized vertices of the three graphs and their links in both directions."""
    raw_edges = read_edge_lists(spark, data_dir)
    vertices = materialize(graph.graph_vertices(raw_edges))
    return vertices, graph.undirected_links(raw_edges, vertices)


def undirected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an undirected graph from each edge list, dropping dangling edges and keeping the last of any duplicates."""
    _, links = vertices_and_links(spark, data_dir)
    return links


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every node's degree and total weight, to identify hubs and isolated nodes."""
    vertices, links = vertices_and_links(spark, data_dir)
    counts_by_entity = F.broadcast(
        vertices.groupBy("entity").agg(F.count("*").alias("node_count"))
    )
    degrees = graph.degrees(links).withColumnRenamed("src", "id")
    return (
        vertices.join(degrees, ["entity", "id"], "left")
        .fillna(0)
        .join(counts_by_entity, "entity")
    )


def transition_weights(
    spark: SparkSession, data_dir: str, smoothing: float = graph.SMOOTHING
) -> DataFrame:
    """Compute the smoothed transition probability of every directed link, forming the PageRank transition matrix."""
    return graph.transition_probabilities(undirected_edges(spark, data_dir), smoothing)


def edge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report node pairs with conflicting edge weights, along with the weight used for ranking."""
    raw_edges = read_edge_lists(spark, data_dir)
    aggregates = (
        F.count("*").alias("row_count"),
        F.min("weight").alias("min_weight"),
        F.max("weight").alias("max_weight"),
    )
    edges = graph.filter_edges_by_vertices(
        graph.project_edges(raw_edges), materialize(graph.graph_vertices(raw_edges))
    )
    conflicts = graph.pair_weights(edges, *aggregates).filter("min_weight < max_weight")
    return conflicts.selectExpr(
        "entity",
        *graph.PAIR,
        "row_count",
        "min_weight",
        "max_weight",
        "weight AS kept_weight",
    )


def strongest_neighbours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List the top k neighbours of every track, artist and album by link weight."""
    links = undirected_edges(spark, data_dir).filter("weight > 0 AND src <> dst")
    top_links = top_k(
        links, ["entity", "src"], [F.desc("weight"), "dst"], k, "neighbour_pos"
    )
    return top_links.selectExpr(
        "entity", "src AS id", "neighbour_pos", "dst AS neighbour", "weight"
    )


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each graph's connected components, to identify subgraphs ranked independently of the main catalogue."""
    raw_edges = read_edge_lists(spark, data_dir)
    return connected_components(
        graph.graph_vertices(raw_edges),
        graph.pair_weights(graph.project_edges(raw_edges)),
    )


def missing_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists and albums that are referenced by tracks but missing from their own edge lists, and so unranked."""
    foreign_keys = ["artists", "albums"]
    tracks = (
        read_table(spark, data_dir, "tracks")
        .filter("id IS NOT NULL")
        .groupBy("id", *foreign_keys)
        .count()
    )
    references = tracks.unpivot(
        ["id", "count"], foreign_keys, "entity", "missing_id"
    ).filter("missing_id IS NOT NULL")
    counts = F.count_distinct("id").alias("track_count"), F.sum("count").alias(
        "row_count"
    )
    vertices = graph.graph_vertices(
        read_edge_lists(spark, data_dir, foreign_keys)
    ).withColumnRenamed("id", "missing_id")
    return (
        references.groupBy("entity", "missing_id")
        .agg(*counts)
        .join(vertices, ["entity", "missing_id"], "left_anti")
    )


def approx_graph_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each edge list's distinct node, linked pair and name counts in one scan, to size a run in advance."""

    def approx_distinct_sql(condition: str, value: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg(IF({condition}, xxhash64({value}), NULL), {SKETCH_BITS}))"

    size_exprs = (
        "count(*) AS row_count",
        approx_distinct_sql("id IS NOT NULL", "id") + " AS node_estimate",
        approx_distinct_sql(
            "id IS NOT NULL AND id_2 IS NOT NULL", "least(id, id_2), greatest(id, id_2)"
        )
        + " AS pair_estimate",
        approx_distinct_sql("name IS NOT NULL", "name") + " AS name_estimate",
    )
    return union_with_label(
        {
            entity: read_table(spark, data_dir, entity).selectExpr(*size_exprs)
            for entity in ENTITIES
        }
    )


JOBS = (
    undirected_edges,
    node_degrees,
    transition_weights,
    edge_conflicts,
    strongest_neighbours,
    graph_components,
    missing_references,
    approx_graph_sizes,
)
