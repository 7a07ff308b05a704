"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunerank.operators.graph import assign_node_ids, build_encoded_links
from tunerank.operators.lineage import materialize


def connected_components(vertices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``(entity, id, component, component_size)``, where ``component`` is the smallest reachable id.

    Only pairs with a positive weight count as edges. Each contraction merges every node into one of its neighbours,
    shrinking the graph by a constant factor, so even a long chain needs only O(log n) iterations.
    """
    nodes = assign_node_ids(vertices)
    links = build_encoded_links(pairs.filter("weight > 0"), nodes).select("src", "dst")
    leader_mappings = []
    while not (links := materialize(links.filter("src <> dst"))).isEmpty():
        leader_mappings.append(
            materialize(_assign_leaders(links, seed=len(leader_mappings)))
        )
        links = _relabel_nodes(
            _relabel_nodes(links, "src", leader_mappings[-1]),
            "dst",
            leader_mappings[-1],
        ).distinct()

    labelled = nodes
    if leader_mappings:
        final_mapping = leader_mappings.pop()
        for mapping in reversed(leader_mappings):
            final_mapping = _relabel_nodes(mapping, "leader", final_mapping)
        labelled = materialize(_relabel_nodes(nodes, "node", final_mapping))
    components = labelled.groupBy("node").agg(
        F.min("id").alias("component"), F.count("*").alias("component_size")
    )
    return labelled.join(materialize(components), "node").drop("node")


def _assign_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Map each linked ``member`` to its ``leader``, the node with the lowest hash among itself and its neighbours."""
    neighbours = links.groupBy("src").agg(
        F.expr(f"min_by(dst, xxhash64(dst, {seed})) AS dst")
    )
    leader = f"IF(xxhash64(dst, {seed}) < xxhash64(src, {seed}), dst, src) AS leader"
    return neighbours.selectExpr("src AS member", leader)


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the node in ``column`` with its leader, if it has one."""
    joined = df.join(
        leaders.selectExpr(f"member AS {column}", "leader AS _leader"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("_leader", column)).select(*df.columns)
