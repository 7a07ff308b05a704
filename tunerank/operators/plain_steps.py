"""Unaccelerated PageRank power iteration: apply one step to given ranks, or trace the steps until convergence."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunerank.functions.sql import parse_expressions
from tunerank.operators.lineage import materialize
from tunerank.operators.network import Network
from tunerank.operators.packed_links import Update
from tunerank.operators.relational import create_small_df
from tunerank.operators.walks import (
    TELEPORT,
    PackedStepper,
    Stepper,
    Walk,
    per_graph_constant,
    prepare_walks,
    with_norms,
)

# A row-based trace keeps each step's ranks as a column until the job ends, so longer jobs mean wider rows.
STEPS_PER_JOB = 7


def trace_convergence(
    network: Network, teleport: float = TELEPORT, tol: float = 1e-8, max_iter: int = 200
) -> DataFrame:
    """Record ``(entity, step, mass, l1_change)`` from uniform ranks until each entity's change is below ``tol``."""
    trace, step = [], 0
    with prepare_walks(network, [Walk("rank", teleport)]) as stepper:
        is_packed = isinstance(stepper, PackedStepper)
        unconverged = set(stepper.entities)
        step_metrics = (
            stepper.links.trace(stepper.start, STEPS_PER_JOB)
            if is_packed
            else _iter_step_metrics(stepper)
        )
        while unconverged:
            step += 1
            for entity, (mass, l1_change) in zip(stepper.entities, next(step_metrics)):
                if entity in unconverged:
                    trace.append((entity, step, mass, l1_change))
                if l1_change < tol or step >= max_iter:
                    unconverged.discard(entity)
    return create_small_df(
        network.nodes.sparkSession,
        trace,
        "entity string, step int, mass double, l1_change double",
    )


def _iter_step_metrics(stepper: Stepper) -> Iterator[Sequence[Sequence[float]]]:
    """Yield every graph's mass and L1 change for each power iteration step of the ``rank`` walk."""
    rank_cols = [*(f"rank_{lag}_before" for lag in range(STEPS_PER_JOB, 0, -1)), "rank"]
    lag_updates = [Update(older, own=newer) for older, newer in pairwise(rank_cols)]
    steps = [
        [*lag_updates[-step:], Update("rank", walk="rank")]
        for step in range(1, STEPS_PER_JOB + 1)
    ]
    metrics_sql = ", ".join(
        f"struct(max({new}_norm / {old}_norm), sum(abs({new} / {new}_norm - {old} / {old}_norm)))"
        for old, new in pairwise(rank_cols)
    )
    agg_exprs = parse_expressions(
        [f"array({metrics_sql}) AS steps", "sum(rank) AS total"]
    )

    state = stepper.start
    while True:
        state = stepper.run(state, steps).checkpoint()
        graph_metrics = sorted(
            with_norms(state).groupBy("graph").agg(*agg_exprs).collect()
        )
        yield from zip(*(row.steps for row in graph_metrics))
        state = state.selectExpr(
            "node",
            f"rank / {per_graph_constant(row.total for row in graph_metrics)} AS rank",
        )


def _normalize_per_entity(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add ``node_count`` and ``output_col``: the input normalized to sum to 1 per entity (uniform if it sums to 0)."""
    df = materialize(df)
    entity_totals = df.groupBy("entity").agg(
        F.sum(input_col).alias("total"), F.count("*").alias("node_count")
    )
    normalized = F.expr(f"IF(total > 0, {input_col} / total, 1D / node_count)")
    return (
        df.join(F.broadcast(entity_totals), "entity")
        .withColumn(output_col, normalized)
        .drop("total")
    )


def inflows(transitions: DataFrame, ranks: DataFrame) -> DataFrame:
    """Compute each node's ``inflow`` of ``start_rank``. Transitions are materialized so AQE can split skewed keys."""
    return (
        materialize(transitions)
        .join(ranks.withColumnRenamed("id", "src"), ["entity", "src"])
        .groupBy("entity", F.col("dst").alias("id"))
        .agg(F.expr("sum(probability * start_rank) AS inflow"))
    )


def advance_ranks(
    transitions: DataFrame, initial_values: DataFrame, teleport: float = TELEPORT
) -> DataFrame:
    """Run one step from ``initial_values (entity, id, value)``, which must give every node a non-negative value.

    Returns the values normalized to sum to 1 (``start_rank``) and the result before and after renormalization
    (``raw_rank``, ``next_rank``).
    """
    ranks = _normalize_per_entity(initial_values, "value", "start_rank")
    inflow = inflows(transitions, ranks)
    raw_rank_expr = (
        f"{1 - teleport}D * coalesce(inflow, 0D) + {teleport}D / node_count AS raw_rank"
    )
    raw_ranks = ranks.join(inflow, ["entity", "id"], "left").selectExpr(
        "entity", "id", "start_rank", raw_rank_expr
    )
    return _normalize_per_entity(raw_ranks, "raw_rank", "next_rank").drop("node_count")
