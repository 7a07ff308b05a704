"""A streaming sink table with exactly-once writes per micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunerank.operators.lineage import materialize_measured
from tunerank.operators.relational import create_small_df, union_all
from tunerank.sources import files
from tunerank.sources.store import Store

PARTS_PER_MERGE = 8
BUCKETS = 64


class BatchTable:
    """A merge-on-read table that stores each batch under its id, so writes are incremental and replays are idempotent.

    ``merge`` reduces any union of batches to the table's rows, for example by keeping the latest row per key or by
    summing; the default is append-only. Compaction is tiered: every ``parts_per_merge`` parts of one tier are merged
    into one part of the next. Readers therefore open few folders, and write amplification is logarithmic.
    Compacted parts are partitioned by a hash of ``keys``, so lookups can use partition pruning.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        keys: Sequence[str] = (),
        parts_per_merge: int | None = PARTS_PER_MERGE,
    ):
        self._parts = Store(store.spark, f"{store.root}/{name}")
        self._schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._merge = merge
        self._keys = keys
        self._parts_per_merge = parts_per_merge

    def is_seeded(self) -> bool:
        return self._parts.has("seed")

    def seed(self, df: DataFrame) -> DataFrame:
        """Write and return the initial snapshot that precedes the first batch."""
        return self._write_run("seed", df)

    def add(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch, compact if due, and return the batch's rows. A replay keeps the rows already committed."""
        stop, span_size = batch_id + 1, 1
        stored_df = self._parts.load_or_compute(
            _part_name(batch_id, stop), lambda: df.to(self._schema)
        )
        while self._parts_per_merge and stop % (span_size * self._parts_per_merge) == 0:
            span_size *= self._parts_per_merge
        if not self._parts.has(name := _part_name(stop - span_size, stop)):
            self._write_run(
                name, self._merge(self._rows(self._covering(stop - span_size, stop)))
            )
        return stored_df

    def add_unseen(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write and return the distinct rows not present in earlier batches. Rows must not contain nulls."""
        distinct_df = df.distinct()
        return self.add(
            batch_id,
            distinct_df.join(
                self.read(batch_id, matching=distinct_df), df.columns, "left_anti"
            ),
        )

    def batch_count(self) -> int:
        """Return the last committed batch id plus one, or 0 if there are no batches."""
        return max(
            (
                stop
                for start, stop in self._spans()
                if self._parts.has(_part_name(start, stop))
            ),
            default=0,
        )

    def read(
        self,
        before: float = float("inf"),
        matching: DataFrame | None = None,
        since: int = 0,
    ) -> DataFrame:
        """Read and merge the batches with ids in ``[since, before)``, including any seed rows when ``since`` is 0.

        If given, ``matching`` filters the rows with a semi join on all of its columns, which must include ``keys``.
        """
        part_names = ["seed"] * (not since and self.is_seeded()) + self._covering(
            since, before
        )
        if matching is None or not part_names:
            df = self._rows(part_names)
        else:
            lookup_df, metrics = materialize_measured(
                matching.distinct().withColumn("bucket", self._bucket()),
                buckets="collect_set(bucket)",
            )
            df = self._rows(part_names, list(metrics["buckets"])).join(
                lookup_df, matching.columns, "left_semi"
            )
        return self._merge(df).select(self._schema.names)

    def _bucket(self) -> Column:
        return F.pmod(F.hash(F.lit(0), *self._keys), BUCKETS)

    def _write_run(self, name: str, df: DataFrame) -> DataFrame:
        bucketed_df = (
            df.to(self._schema)
            .withColumn("bucket", self._bucket())
            .hint("rebalance", "bucket")
        )
        return self._parts.write(name, bucketed_df, by="bucket").drop("bucket")

    def _spans(self) -> list[tuple[int, int]]:
        split_names = (
            name.split("-")
            for name in files.list_folder(self._parts.spark, self._parts.root)
        )
        return [
            (int(tokens[1]), int(tokens[2]))
            for tokens in split_names
            if tokens[0] == "batches"
        ]

    def _covering(self, since: int, before: float) -> list[str]:
        """Return the names of the fewest committed parts that cover the batch range ``[since, before)``."""
        part_names = []
        for start, stop in sorted(self._spans(), key=lambda span: (span[0], -span[1])):
            if (
                since <= start
                and stop <= before
                and self._parts.has(_part_name(start, stop))
            ):
                part_names.append(_part_name(start, stop))
                since = stop
        return part_names

    def _rows(
        self, part_names: Sequence[str], buckets: Sequence[int] = range(BUCKETS)
    ) -> DataFrame:
        def prune_partitions(df: DataFrame) -> DataFrame:
            return (
                df.filter(F.col("bucket").isin(*buckets)).drop("bucket")
                if "bucket" in df.columns
                else df
            )

        part_dfs = [prune_partitions(self._parts.read(name)) for name in part_names]
        return union_all(
            part_dfs or [create_small_df(self._parts.spark, [], self._schema)]
        )


def _part_name(start: int, stop: int) -> str:
    return f"batches-{start}-{stop}"
