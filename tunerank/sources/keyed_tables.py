"""Hash-bucketed tables that support key lookups without a full scan.

Rows are partitioned by the hash bucket of their key and sorted by key within each file. A lookup filters on the
bucket to prune partitions. For small key sets, it also pushes down a key filter to skip row groups and pages.
"""

from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from tunerank.operators.relational import MAX_BROADCAST_BYTES
from tunerank.sources.store import Store

MAX_BUCKETS = 2**16

# Maximum number and length of keys for predicate pushdown.
MAX_PUSHED_KEYS = 128
MAX_PUSHED_LENGTH = 256

# Maximum number of key hashes to broadcast, at about 16 bytes each.
MAX_PREFILTER_KEYS = MAX_BROADCAST_BYTES // 16


def bucket_count(rows: int) -> int:
    """Return a power of two near ``sqrt(rows) / 32``, so files grow with the table and lookups read a smaller share."""
    return min(MAX_BUCKETS, 2 ** max(0, rows.bit_length() // 2 - 5))


def write_bucketed(
    store: Store, name: str, rows: DataFrame, key: str, buckets: int, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Write the rows, and return them with their ``bucket`` along with the SQL aggregates observed during the write.

    Skewed buckets are split across multiple tasks and files.
    """
    bucketed_df = rows.withColumn("bucket", F.expr(_bucket(key, buckets)))
    bucketed_df = (
        bucketed_df.hint("rebalance", "bucket")
        if buckets > 1
        else bucketed_df.coalesce(1)
    )
    observation = Observation()
    if aggregates:
        bucketed_df = bucketed_df.observe(
            observation,
            *(F.expr(sql).alias(alias) for alias, sql in aggregates.items()),
        )
    stored_df = store.write(
        name, bucketed_df.sortWithinPartitions("bucket", key), by="bucket"
    )
    return stored_df, observation.get if aggregates else {}


class KeyLookup:
    """Look up the keys of a single-column DataFrame in tables with at most ``buckets`` buckets.

    The keys are summarised once, on first use. Only bucket IDs and small key sets are collected to the driver.
    A few thousand keys hit every bucket. If they are still a small fraction of the table, set ``sifts`` to also
    prefilter rows by key hash.
    """

    def __init__(self, keys: DataFrame, buckets: int, sifts: bool = False):
        self._keys = keys.toDF("key")
        self._buckets = buckets
        self._sifts = sifts

    def narrow(self, df: DataFrame, key: str, buckets: int) -> DataFrame:
        """Prune a bucketed table to the rows that match the keys. The result may include false positives."""
        if buckets == 1:
            return df
        bucket_ids = sorted({bucket % buckets for bucket in self._summary.buckets})
        df = df.filter(f"bucket IN ({', '.join(map(str, bucket_ids)) or 'NULL'})")
        if self._summary.few is not None:
            return df.filter(F.col(key).isin(self._summary.few))
        return self.sift(df, key) if self._sifts else df

    def sift(self, df: DataFrame, key: str) -> DataFrame:
        """Prefilter any DataFrame by key hash without a shuffle. The result may include false positives."""
        if self._buckets == 1 or self._summary.size > MAX_PREFILTER_KEYS:
            return df
        hashes_df = F.broadcast(self._keys.selectExpr("xxhash64(key) AS _wanted"))
        return df.join(hashes_df, F.xxhash64(key) == F.col("_wanted"), "left_semi")

    @cached_property
    def _summary(self) -> Row:
        is_pushable_sql = f"min(key) = max(key) AND count_if(length(key) <= {MAX_PUSHED_LENGTH}) = count(*)"
        keys_by_bucket = self._keys.groupBy(
            F.expr(f"{_bucket('key', MAX_BUCKETS)} AS bucket")
        )
        return (
            keys_by_bucket.agg(
                F.expr(f"IF({is_pushable_sql}, min(key), NULL) AS key"),
                F.count("*").alias("size"),
            )
            .selectExpr(
                "coalesce(sum(size), 0) AS size",
                f"collect_set(bucket % {self._buckets}) AS buckets",
                f"IF(count(key) = count(*) AND count(*) <= {MAX_PUSHED_KEYS}, collect_list(key), NULL) AS few",
            )
            .first()
        )


def _bucket(key: str, buckets: int) -> str:
    return f"int(pmod(xxhash64({key}), {buckets}))"
