"""Immutable, write-once segments that make up a persisted index."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunerank.functions.sql import parse_expressions
from tunerank.operators.postings import build_postings
from tunerank.operators.relational import union_all
from tunerank.schemas import KEY_COLUMNS, TEXT_FIELDS
from tunerank.sources.keyed_tables import KeyLookup, bucket_count, write_bucketed
from tunerank.sources.store import Store

# The lookup key of each bucketed table in a segment.
KEYS = {
    "documents": "id",
    "dictionary": "key_value",
    "postings": "term",
    "terms": "term",
}

# Minimum number of segments to merge at once.
SEGMENTS_PER_MERGE = 4

# Statistics collected on write. tf / dl sums to 1 per field value, so its total is the field's document count.
_TERM_AGGREGATES = (
    "sum(sign) AS df",
    "sum(sign * tf) AS total_tf",
    "sum(sign * tf / dl) AS share",
)
_FIELD_AGGREGATES = {
    f"{metric}_{field}": f"bigint(round(coalesce(sum(IF(field = '{field}', {column}, 0)), 0)))"
    for field in TEXT_FIELDS
    for metric, column in (("n_docs", "share"), ("total_dl", "total_tf"))
}
_CODE_AGGREGATES = {
    **{
        f"codes_{column}": f"count_if(key_column = '{column}')"
        for column in KEY_COLUMNS
    },
    "numbering": "coalesce(bit_xor(xxhash64(key_column, code, key_value)), 0)",
}


class SegmentContent(NamedTuple):
    """Input data for a new segment. The expected document count only determines the number of buckets."""

    documents: DataFrame
    dictionary: DataFrame
    expected_size: int
    tombstones: DataFrame | None = None


class Segment:
    """A batch of documents, stored as a delta on top of the older segments of an index.

    - ``documents`` and their ``postings``.
    - ``dictionary``: the keys whose codes were assigned in this segment.
    - ``tombstones``: the ``id``, ``segment`` and text fields of each older document that is replaced.
    - ``terms``: the net change in term statistics, adding documents and subtracting tombstones.

    ``summary`` holds the statistics recorded in each index version's metadata, so reading them never needs a scan.
    """

    def __init__(
        self,
        store: Store,
        summary: Mapping[str, Any],
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self._parts = store
        self.summary = summary
        self._tables = dict(tables or {})
        self.name = summary["name"]
        self.size = summary["size"]
        self.buckets = summary["buckets"]

    @classmethod
    def write(cls, store: Store, content: SegmentContent) -> "Segment":
        """Write a segment, deriving its postings and term statistics from the text fields."""
        documents, dictionary, expected_size, tombstones = content
        num_buckets = bucket_count(expected_size)
        tables = {}

        def write_table(
            name: str, df: DataFrame, /, **aggregates: str
        ) -> dict[str, Any]:
            tables[name], metrics = write_bucketed(
                store, name, df, KEYS[name], num_buckets, **aggregates
            )
            return metrics

        summary = {
            "name": store.root.rpartition("/")[2],
            "buckets": num_buckets,
            "replaces": tombstones is not None,
        }
        with ThreadPoolExecutor(1) as executor:
            dictionary_future = executor.submit(
                inheritable_thread_target(store.spark)(write_table),
                "dictionary",
                dictionary,
                **_CODE_AGGREGATES,
            )
            summary |= write_table("documents", documents, size="count(*)")
            write_table("postings", build_postings(tables["documents"]))
            deltas = [tables["postings"].drop("bucket").withColumn("sign", F.lit(1))]
            if tombstones is not None:
                tables["tombstones"] = store.write(
                    "tombstones", tombstones.coalesce(num_buckets)
                )
                deltas.append(
                    build_postings(tables["tombstones"]).withColumn("sign", F.lit(-1))
                )
            summary |= write_table(
                "terms",
                union_all(deltas)
                .groupBy("field", "term")
                .agg(*parse_expressions(_TERM_AGGREGATES)),
                **_FIELD_AGGREGATES,
            )
        return cls(store, summary | dictionary_future.result(), tables)

    def read(self, name: str, lookup: KeyLookup | None = None) -> DataFrame:
        """Read a table of this segment. If ``lookup`` is given, prune the files that cannot contain its keys."""
        if name not in self._tables:
            self._tables[name] = self._parts.read(name)
        table = self._tables[name]
        return (
            lookup.narrow(table, KEYS[name], self.buckets) if lookup else table
        ).drop("bucket")


def live_rows(
    segments: Sequence[Segment], table_name: str, lookup: KeyLookup | None = None
) -> DataFrame:
    """Read the non-tombstoned ``documents`` or ``postings`` of the newest segments, adding a ``segment`` column."""
    df = union_all(
        seg.read(table_name, lookup).withColumn("segment", F.lit(seg.name))
        for seg in segments
    )
    tombstones = [
        seg.read("tombstones").select("id", "segment")
        for seg in segments
        if seg.summary["replaces"]
    ]
    if not tombstones:
        return df
    return df.join(union_all(tombstones), ["id", "segment"], "left_anti").select(
        df.columns
    )


def find_merge_start(sizes: Sequence[int], batch_size: int) -> int:
    """Return the index of the first segment to merge with ``batch_size`` new documents, or ``len(sizes)`` if none.

    A merge starts at a segment only once the newer data adds up to its size. This keeps both the segment count and
    the number of rewrites per document logarithmic, and avoids rewriting a large index for one small batch.
    """
    candidates = range(len(sizes) + 2 - SEGMENTS_PER_MERGE)
    return next(
        (
            start
            for start in candidates
            if sizes[start] <= sum(sizes[start + 1 :]) + batch_size
        ),
        len(sizes),
    )
