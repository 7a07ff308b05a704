"""General-purpose DataFrame operations that stay parallel under heavy key skew."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunerank.functions.sql import array_literal_sql, bucket_index_sql
from tunerank.operators.lineage import materialize

Order = Sequence[Column | str]

MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 4_000_000
MAX_BROADCAST_BYTES = 32 * 2**20


def estimate_task_count(spark: SparkSession, row_count: float) -> int:
    """Choose a task count for ``row_count`` rows: up to one per core, or more if tasks would be too large."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / MIN_ROWS_PER_TASK)
    )
    return max(1, parallelism, math.ceil(row_count / MAX_ROWS_PER_TASK))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from in-memory rows, such as a report or a model. Uses Arrow to avoid Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def broadcast_if_small(df: DataFrame, size_in_bytes: float) -> DataFrame:
    """Add a broadcast hint if the measured size is within the limit; otherwise leave ``df`` to a shuffle join."""
    return F.broadcast(df) if size_in_bytes <= MAX_BROADCAST_BYTES else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "entity"
) -> DataFrame:
    """Union DataFrames with the same columns, adding each one's name as a leading ``label_col`` column."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def position_in_group(by: Sequence[str], order: Order) -> Column:
    """Return a row's 0-based position in its group. Intended for groups of bounded size, such as one query's hits."""
    return (F.row_number().over(Window.partitionBy(*by).orderBy(*order)) - 1).cast(
        "long"
    )


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    k: int,
    output_col: str | None = None,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 0-based position in ``output_col`` if given.

    Each task shuffles at most ``k`` rows per group to the final sort, however large the group. Spark's window group
    limit handles this up to a configured ``k``; above that, groups are salted and each salt bucket is limited first.
    """

    def limit_per_group(input_df: DataFrame, *keys: str) -> DataFrame:
        ranked = input_df.withColumn(
            "_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        return ranked.where(f"_place <= {k}")

    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(F.xxhash64(*df.columns), spark.sparkContext.defaultParallelism)
        df = limit_per_group(df.withColumn("_part", salt), *by, "_part").drop("_part")
    top_rows = limit_per_group(df, *by)
    return (
        top_rows.withColumn(output_col, F.expr("bigint(_place - 1)"))
        if output_col
        else top_rows
    ).drop("_place")


def latest_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values in each group; null sorts lowest and NaN highest."""
    return top_k(df, by, [F.desc(column) for column in order], 1)


def global_top_k(df: DataFrame, order: Order, limit: int, output_col: str) -> DataFrame:
    """Return the first ``limit`` rows of the whole DataFrame, with their 0-based position in ``output_col``."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn(output_col, position_in_group([], order))
    )


def dense_ids(
    df: DataFrame, order: Order, output_col: str, within: str | None = None
) -> DataFrame:
    """Assign ids 0 to n-1 in the given order without moving all rows to a single partition.

    Each range partition numbers its own rows, and only per-partition statistics are collected to compute
    the offsets. ``within`` names a low-cardinality, non-null label column, such as the entity; the ids
    restart at 0 for each of its values.
    """
    group_cols = [within] if within else []
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order)
        .sortWithinPartitions(*group_cols, *order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    runs = partitioned.groupBy("_range", *group_cols).agg(
        F.min("_serial").alias("start"), F.count("*").alias("size")
    )

    partition_offsets = Counter()
    group_starts = {}
    preceding_rows = 0
    for run in sorted(runs.collect(), key=lambda run: run.start):
        partition_offsets[run["_range"]] = preceding_rows - run.start
        if within:
            group_starts.setdefault(run[within], preceding_rows)
        preceding_rows += run.size

    offsets = array_literal_sql(
        (partition_offsets[i] for i in range(max(partition_offsets, default=0) + 1)),
        "bigint",
    )
    row_id = F.expr(f"_serial + {offsets}[_range]")
    for label, start in group_starts.items():
        row_id -= F.when(F.col(within) == label, start).otherwise(0)
    return partitioned.withColumn(output_col, row_id).drop("_range", "_serial")


def collect_rows_at(df: DataFrame, positions: Iterable[int]) -> dict[int, tuple]:
    """Collect the rows at a few 0-based positions of the DataFrame sorted by all its columns.

    Duplicates are counted and collapsed before the sort. Only partition sizes and the requested rows reach the driver.
    """
    order, positions = df.columns, sorted(set(positions))
    row_counts = df.groupBy(*order).agg(F.count("*").alias("_copies"))
    partitioned = materialize(
        row_counts.repartitionByRange(*order).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    sizes = dict(partitioned.groupBy("_range").sum("_copies").collect())
    offsets = array_literal_sql(
        accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0),
        "bigint",
    )
    stop = F.expr(f"{offsets}[_range]") + F.sum("_copies").over(
        Window.partitionBy("_range").orderBy(*order)
    )
    bounds = (
        f"{bucket_index_sql(positions, '_stop - _copies')} AS _from",
        f"{bucket_index_sql(positions, '_stop')} AS _to",
    )
    matched_rows = (
        partitioned.withColumn("_stop", stop)
        .selectExpr(*bounds, *order)
        .where("_from < _to")
        .collect()
    )
    return {
        position: row[2:]
        for row in matched_rows
        for position in positions[row[0] : row[1]]
    }
