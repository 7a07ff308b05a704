"""Random walks with restart, structured so that each step is one join and one aggregation.

With transition matrix P, teleport probability t and restart distribution b, a step maps the ranks r to
``(1 - t) P'r + t b sum(r)``. That global sum would force a Spark action after every step. To avoid this, each graph
gets a virtual pool node whose value always equals the sum: it collects the rank mass that the nodes retain and
distributes the restart mass over ordinary links. Many steps can then run as one job.

The join shuffles one row for every few links in each step, so large graphs run the same steps on ``PackedLinks``.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunerank.functions.sql import array_literal_sql, parse_expressions
from tunerank.operators.lineage import materialize
from tunerank.operators.network import Network, PinnedLinks
from tunerank.operators.packed_links import PackedLinks, Update
from tunerank.operators.relational import union_all
from tunerank.session import derived_session

TELEPORT = 0.15

# Minimum number of links plus nodes at which shuffling packed arrays outweighs the Python worker overhead.
MIN_PACKED_SIZE = 1_000_000

# Adaptive query execution would replan every step and discard the partitioning that the next step reuses.
_STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


@dataclass(frozen=True)
class Walk:
    """Specification of a rank vector to compute in ``column``. Multiple walks share each pass over the links.

    ``seeds`` is an SQL predicate that selects the nodes where the walk restarts. ``start`` is an SQL expression
    for the initial ranks; where it is null, the node's restart probability is used.
    """

    column: str = "page_rank"
    teleport: float = TELEPORT
    seeds: str = "true"
    start: str = "NULL"

    def __post_init__(self):
        if not 0 < self.teleport <= 1:
            raise ValueError(
                f"the teleport probability must be in (0, 1], not {self.teleport}"
            )

    @property
    def restart(self) -> str:
        """Name of the column that holds the restart probability of a node or link."""
        return f"{self.column}_restart"

    @property
    def first_guess(self) -> str:
        """SQL expression for a node's initial rank."""
        return f"coalesce({self.start}, {self.restart})"

    @property
    def flow(self) -> str:
        """SQL expression for a link's rank contribution in a standard power iteration step."""
        return f"({1 - self.teleport}D * probability + {self.teleport}D * {self.restart}) * {self.column}"


@dataclass(frozen=True)
class Stepper:
    """Iterates a state DataFrame that has one row per ``node`` and any number of value columns.

    Every node has one self-loop flagged ``is_self``. It propagates the node's own values to the next step and
    holds ``graph``, the node's index into ``entities``. Pool nodes have negative ids.
    """

    entities: list[str]
    start: DataFrame
    links: PinnedLinks
    gather: PinnedLinks | None
    walks: Sequence[Walk]

    def run(
        self,
        state: DataFrame,
        steps: Sequence[Sequence[Update]],
        precision: float = 0.0,
    ) -> DataFrame:
        """Return the state after ``steps``, with ``graph``. Values are always doubles, so ``precision`` is ignored."""
        for step_number, updates in enumerate(steps, start=1):
            graph_exprs = ["max(graph) AS graph"] if step_number == len(steps) else []
            state = self._step(
                state, parse_expressions([*graph_exprs, *map(self._aggregate, updates)])
            )
        return state

    def _aggregate(self, update: Update) -> str:
        terms = [walk.flow for walk in self.walks if walk.column == update.walk]
        if update.own:
            factor = (
                f"{per_graph_constant(update.factors)} * " if update.factors else ""
            )
            terms.append(f"IF(is_self, {factor}{update.own}, 0D)")
        return f"sum({' + '.join(terms)}) AS {update.column}"

    def _step(self, state: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
        """Compute the next state by aggregating over each node's incoming links and their source values."""
        if self.gather:
            weighted_sums = (
                f"sum(probability * {name}) AS {name}"
                for name in state.columns
                if name != "node"
            )
            state = self.gather.push(state, parse_expressions(weighted_sums))
        return self.links.push(state, aggregates)


@dataclass(frozen=True)
class PackedStepper:
    """A ``Stepper`` variant for large graphs. Blocks exchange their sums directly, so the state has no pool nodes."""

    entities: list[str]
    start: DataFrame
    links: PackedLinks

    def run(
        self,
        state: DataFrame,
        steps: Sequence[Sequence[Update]],
        precision: float = 0.0,
    ) -> DataFrame:
        return self.links.run(state, steps, precision)


def per_graph_constant(values: Iterable[float]) -> str:
    """Return an SQL expression that selects a constant from ``values`` by ``graph`` index."""
    return f"{array_literal_sql(values)}[graph]"


def with_norms(state: DataFrame) -> DataFrame:
    """Drop pool nodes, then add the per-graph ``node_count`` and L1 norm of each value column as ``<name>_norm``."""
    norms = (
        f"sum(abs({name})) AS {name}_norm"
        for name in state.columns
        if name not in ("node", "graph")
    )
    nodes = state.filter("node >= 0")
    per_graph_stats = nodes.groupBy("graph").agg(
        F.count("*").alias("node_count"), *parse_expressions(norms)
    )
    return nodes.join(F.broadcast(per_graph_stats), "graph")


@contextmanager
def prepare_walks(
    network: Network, walks: Sequence[Walk]
) -> Iterator[Stepper | PackedStepper]:
    """Yield a stepper for the walks, keeping the network's links cached until the context exits."""
    entities, node_count, nodes = _pooled_nodes(network.nodes, walks)
    if (
        network.pairs is not None
        and 2 * network.pair_count + node_count >= MIN_PACKED_SIZE
    ):
        restart_exprs = (f"{walk.restart} AS {walk.column}" for walk in walks)
        node_attrs = nodes.selectExpr(
            "node",
            "graph",
            "retention",
            "coalesce(divisor, 1D) AS divisor",
            *restart_exprs,
        )
        initial_state = nodes.selectExpr(
            "node", *(f"{walk.first_guess} AS {walk.column}" for walk in walks)
        )
        teleport_probs = {walk.column: walk.teleport for walk in walks}
        with PackedLinks(
            network.pairs,
            node_attrs,
            teleport_probs,
            len(entities),
            network.pair_count + node_count,
        ) as packed:
            yield PackedStepper(
                entities,
                _materialize_initial_state(initial_state, packed.tasks),
                packed,
            )
        return

    rank_exprs = (f"sum({walk.first_guess}) AS {walk.column}" for walk in walks)
    initial_state = (
        nodes.withColumn("node", F.expr("explode(array(node, pool))"))
        .groupBy("node")
        .agg(*parse_expressions(rank_exprs))
    )
    with ExitStack() as stack:
        links = stack.enter_context(
            PinnedLinks(_pooled_links(network.links, nodes, len(entities), walks))
        )
        initial_state = _materialize_initial_state(initial_state, links.tasks)
        gather = None
        if network.gather is not None:
            self_loops = initial_state.selectExpr(
                "node", "node AS dst", "1D AS probability"
            )
            gather = stack.enter_context(
                PinnedLinks(network.gather.unionByName(self_loops), links.tasks)
            )
        yield Stepper(entities, initial_state, links, gather, walks)


def _materialize_initial_state(
    initial_state: DataFrame, num_partitions: int
) -> DataFrame:
    """Materialize the initial state in a session whose shuffle partition count matches that of the links."""
    settings = {**_STEP_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)}
    return materialize(
        initial_state, derived_session(initial_state.sparkSession, settings)
    )


def _pooled_nodes(
    nodes: DataFrame, walks: Sequence[Walk]
) -> tuple[list[str], int, DataFrame]:
    """Return the small entity list, the node count, and the nodes with ``graph``, ``pool`` and restart probabilities."""
    seed_counts = (f"count_if({walk.seeds}) AS {walk.column}" for walk in walks)
    graphs = sorted(
        nodes.groupBy("entity")
        .agg(*parse_expressions(["count(*) AS node_count", *seed_counts]))
        .collect()
    )
    entities = [graph.entity for graph in graphs]
    restart_exprs = (
        f"IF({walk.seeds}, 1 / {per_graph_constant(graph[walk.column] for graph in graphs)}, 0D) AS {walk.restart}"
        for walk in walks
    )
    entity_pos = F.array_position(
        F.lit(entities).cast("array<string>"), F.col("entity")
    )
    pooled = nodes.withColumns(
        {"graph": (entity_pos - 1).cast("int"), "pool": -entity_pos}
    ).selectExpr("*", *restart_exprs)
    return entities, sum(graph.node_count for graph in graphs), pooled


def _pooled_links(
    links: DataFrame, nodes: DataFrame, graph_count: int, walks: Sequence[Walk]
) -> DataFrame:
    """Union the network's links with the links to and from pool nodes and a self-loop for every node."""
    restart_cols = [walk.restart for walk in walks]
    pools = nodes.sparkSession.range(graph_count, numPartitions=1).selectExpr(
        "int(id) AS graph", "-id - 1 AS node"
    )
    self_loop_exprs = "node", "node AS dst", "true AS is_self", "graph"
    link_dfs = (
        links,
        nodes.selectExpr("node", "pool AS dst", "retention AS probability"),
        nodes.selectExpr("pool AS node", "node AS dst", *restart_cols),
        nodes.selectExpr(*self_loop_exprs),
        pools.selectExpr(
            *self_loop_exprs, *(f"1D AS {column}" for column in restart_cols)
        ),
    )
    return union_all(link_dfs).fillna(
        {"is_self": False, **dict.fromkeys(["probability", "graph", *restart_cols], 0)}
    )
