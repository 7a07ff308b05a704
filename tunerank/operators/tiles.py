"""A skew-aware many-to-many join that balances both input and output rows across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunerank.operators.lineage import materialize_measured
from tunerank.operators.relational import estimate_task_count

TILE_SIDE = 500


def count_rows_per_join_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``left_rows`` and ``right_rows`` counts for each join key present on both sides."""
    combined = left.selectExpr(*keys, "true AS on_left").unionByName(
        right.selectExpr(*keys, "false AS on_left")
    )
    counts = F.expr("count_if(on_left) AS left_rows"), F.expr(
        "count_if(NOT on_left) AS right_rows"
    )
    return (
        combined.groupBy(*keys).agg(*counts).filter("left_rows > 0 AND right_rows > 0")
    )


class TiledJoin:
    """An inner join that counts rows per key before running. Both sides are read twice, so materialize them first.

    Adaptive query execution detects skew from input bytes, so it misses keys whose modest inputs produce a huge
    output. This join salts such keys into tiles of about ``tile_size`` by ``tile_size`` rows, spread across tasks.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        tile_size: int = TILE_SIDE,
    ):
        self._left = left
        self._right = right
        self._keys = list(keys)
        self._side = tile_size
        self._sizes, metrics = materialize_measured(
            count_rows_per_join_key(left, right, keys),
            inputs="coalesce(sum(left_rows + right_rows), 0)",
            outputs="coalesce(sum(double(left_rows) * right_rows), 0)",
            largest="coalesce(max(double(left_rows) * right_rows), 0)",
        )
        self.input_rows = metrics["inputs"]
        self.output_rows = metrics["outputs"]
        self._needs_tiles = metrics["largest"] > tile_size * tile_size

    def rows(self) -> DataFrame:
        left = self._left
        right = self._right
        keys = self._keys
        num_partitions = estimate_task_count(
            left.sparkSession, self.input_rows + self.output_rows
        )
        if self._needs_tiles:
            left = self._tiled(left, "left", "right", num_partitions)
            right = self._tiled(right, "right", "left", num_partitions)
            keys = [*keys, "_left_tile", "_right_tile"]
        left = left.repartition(num_partitions, *keys)
        right = right.repartition(num_partitions, *keys)
        return left.join(right.hint("merge"), keys).drop("_left_tile", "_right_tile")

    def _tiled(
        self, df: DataFrame, side: str, other_side: str, num_partitions: int
    ) -> DataFrame:
        """Salt the rows and repartition them before replicating each row for every salt value of the other side."""
        salt = F.pmod(
            F.xxhash64(*df.columns), F.expr(f"ceil({side}_rows / {self._side})")
        )
        other_salts = F.expr(
            f"sequence(0L, ceil({other_side}_rows / {self._side}) - 1)"
        )
        salted = df.join(self._sizes, self._keys).withColumn(f"_{side}_tile", salt)
        repartitioned = salted.repartition(num_partitions, *self._keys, f"_{side}_tile")
        return repartitioned.select(
            *df.columns,
            f"_{side}_tile",
            F.explode(other_salts).alias(f"_{other_side}_tile"),
        )
