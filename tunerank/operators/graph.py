"""Build undirected, weighted graphs with no dangling edges from raw edge lists.

Every table here has an ``entity`` column, so that several independent graphs share one query plan. Large joins list
it as the last join key, because sorting is fast only when the leading key has high cardinality.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunerank.functions.numbers import is_finite
from tunerank.operators.lineage import materialize
from tunerank.operators.relational import latest_per_group

# Added to a node's total weight before dividing by it, so that a zero total needs no special case.
SMOOTHING = 0.01

PAIR = ("id_low", "id_high")


def is_valid_weight(column: str) -> Column:
    return is_finite(column) & F.expr(f"{column} >= 0")


def unordered_pair(first: str, second: str) -> list[Column]:
    """Return the columns ``id_low`` and ``id_high``, which are the same for both directions of an edge."""
    return [
        F.least(first, second).alias("id_low"),
        F.greatest(first, second).alias("id_high"),
    ]


def graph_vertices(raw_edges: DataFrame) -> DataFrame:
    """Return the distinct ``(entity, id)`` nodes. Keys that appear only as a neighbour are excluded."""
    return raw_edges.filter("id IS NOT NULL").select("entity", "id").distinct()


def project_edges(
    raw_edges: DataFrame, src: str = "id", dst: str = "id_2", weight: str = "pl_count"
) -> DataFrame:
    """Keep rows with non-null endpoints and a finite, non-negative weight, as ``src``, ``dst`` and ``weight``."""
    valid_edges = raw_edges.filter(f"{src} IS NOT NULL AND {dst} IS NOT NULL").filter(
        is_valid_weight(weight)
    )
    return valid_edges.withColumnsRenamed({src: "src", dst: "dst", weight: "weight"})


def filter_edges_by_vertices(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Keep the edges whose destination is in ``vertices``. The source is a node by definition."""
    return edges.join(
        vertices.withColumnRenamed("id", "dst"), ["entity", "dst"], "left_semi"
    )


def unknown_neighbours(raw_edges: DataFrame) -> DataFrame:
    """Materialize the ``(entity, id_2)`` keys that are not nodes.

    There are far fewer of these than nodes, so they are cheaper to join against.
    """
    endpoints = raw_edges.selectExpr(
        "entity", "stack(2, id, true, id_2, false) AS (id_2, is_node)"
    ).filter("id_2 IS NOT NULL")
    keys = endpoints.groupBy("entity", "id_2").agg(
        F.bool_or("is_node").alias("is_node")
    )
    return materialize(keys.filter("NOT is_node").drop("is_node"))


def with_rejection_reason(raw_edges: DataFrame, unknown_keys: DataFrame) -> DataFrame:
    """Add ``reason``: why a row is rejected as a link, or null if it is valid."""
    row_level_reason = (
        F.when(F.isnull("id"), "null_id")
        .when(F.isnull("id_2"), "null_neighbour")
        .when(~is_valid_weight("pl_count"), "bad_weight")
    )
    # Evaluate the row-level checks first, so that their input columns can be pruned before the join.
    neighbours = unknown_keys.selectExpr("*", "'unknown_neighbour' AS other_reason")
    flagged = raw_edges.withColumn("own_reason", row_level_reason).join(
        neighbours, ["id_2", "entity"], "left"
    )
    return flagged.select(
        *raw_edges.columns, F.coalesce("own_reason", "other_reason").alias("reason")
    )


def pair_weights(edges: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate edges to one ``weight`` per unordered key pair, with any extra aggregates over the pair's edges.

    Duplicate edges overwrite each other and are never summed. An edge whose source is the greater key takes
    precedence over the reverse direction, and ties are broken by the highest ``seq``.
    """
    resolved_weight = F.expr(
        "coalesce(max_by(weight, IF(src >= dst, seq, NULL)), max_by(weight, seq)) AS weight"
    )
    return edges.groupBy("entity", *unordered_pair("src", "dst")).agg(
        resolved_weight, *extra_aggs
    )


def upsert_pair_weights(pairs: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert a change feed of edge rows into the pair weights. A pair's latest valid update sets its weight."""
    changes = project_edges(updates).select("*", *unordered_pair("src", "dst"))
    keys = [*PAIR, "entity"]
    latest = latest_per_group(changes, keys, ["changed_at", "update_id"]).selectExpr(
        *keys, "weight AS new_weight"
    )
    return pairs.join(latest, keys, "full").selectExpr(
        "entity", *PAIR, "coalesce(new_weight, weight) AS weight"
    )


def symmetrize_edges(pairs: DataFrame) -> DataFrame:
    """Explode each ``(id_low, id_high)`` pair into one ``(src, dst)`` row per direction. A self-loop yields one row."""
    src = F.expr(
        "explode(IF(id_low = id_high, array(id_low), array(id_low, id_high))) AS src"
    )
    return (
        pairs.select("*", src)
        .withColumn("dst", F.expr("IF(src = id_low, id_high, id_low)"))
        .drop(*PAIR)
    )


def undirected_links(raw_edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Build the undirected links ``(entity, src, dst, weight)`` between ``vertices`` from raw edge rows."""
    pairs = pair_weights(filter_edges_by_vertices(project_edges(raw_edges), vertices))
    return symmetrize_edges(pairs).select("entity", "src", "dst", "weight")


def degrees(links: DataFrame) -> DataFrame:
    """Return the ``degree`` and ``weight_sum`` of every ``(entity, src)`` that has a link."""
    return links.groupBy("entity", "src").agg(
        F.count("*").alias("degree"), F.sum("weight").alias("weight_sum")
    )


def transition_probabilities(
    links: DataFrame, smoothing: float = SMOOTHING
) -> DataFrame:
    """Compute each link's ``probability``: its weight divided by the smoothed total weight of its source."""
    links = materialize(links)
    return links.join(materialize(degrees(links)), ["entity", "src"]).selectExpr(
        "entity", "src", "dst", f"weight / ({smoothing}D + weight_sum) AS probability"
    )


def assign_node_ids(vertices: DataFrame) -> DataFrame:
    """Add ``node``, an arbitrary integer surrogate key, so that iterations avoid comparing and shuffling strings."""
    return materialize(vertices.withColumn("node", F.monotonically_increasing_id()))


def encode_pairs(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace the keys of each weighted pair with node ids. Pairs with an unknown endpoint are dropped."""
    for endpoint in PAIR:
        node_ids = nodes.selectExpr("entity", f"id AS {endpoint}", "node")
        pairs = (
            pairs.join(node_ids, [endpoint, "entity"])
            .drop(endpoint)
            .withColumnRenamed("node", endpoint)
        )
    return pairs.select(*PAIR, "weight")


def build_encoded_links(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build the links ``(src, dst, weight)`` between node ids. Pairs with an unknown endpoint are dropped."""
    return symmetrize_edges(encode_pairs(pairs, nodes)).select("src", "dst", "weight")
