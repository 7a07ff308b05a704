"""Read and write token ids as compressed byte or bit planes.

The ids of all documents form one stream. Each task writes a contiguous shard of it, split into chunks with a fixed
number of ids; only a shard's last chunk may be shorter. Each chunk is transposed into planes: the least significant
byte (or bit) of every id, then the next, and so on. High-order planes have much lower entropy than low-order ones,
so each plane is compressed separately with zstandard. The output folder contains:

``chunks``
    Parquet, one row per chunk: its ``planes`` and the ``documents`` that overlap it.
``index``
    Parquet, one row per chunk: its stream offset, key range, plane sizes and file name.
``manifest.json``
    The plane layout and shard start offsets. It is written last, so only a complete folder can be opened.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunerank.functions.sql import array_literal_sql
from tunerank.llm.arrays import to_binary_array, lengths_to_offsets, slice_texts
from tunerank.llm.vocabulary import Vocabulary
from tunerank.sources import files

CHUNK_SCHEMA = "offset long, n_ids long, planes array<binary>, documents array<struct<key: long, offset: long, size: long>>"

# Chunks are large and already compressed. Small row groups bound the memory usage of writers and readers.
CHUNK_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class PlaneLayout:
    """Layout for splitting ids of ``id_bits`` bits into planes of ``plane_bits`` bits (8 or 1)."""

    id_bits: int
    plane_bits: int = 8
    level: int = 3

    def __post_init__(self):
        if self.plane_bits not in (1, 8):
            raise ValueError("planes hold either 1 or 8 bits of each id")

    def compress(self, ids: np.ndarray) -> list[bytes]:
        compressor = zstandard.ZstdCompressor(self.level, write_checksum=True)
        planes = (
            (ids >> shift).astype(np.uint8)
            for shift in range(0, self.id_bits, self.plane_bits)
        )
        return [
            compressor.compress(
                np.packbits(plane & 1) if self.plane_bits == 1 else plane
            )
            for plane in planes
        ]

    def expand(self, planes: Sequence[bytes], count: int) -> np.ndarray:
        ids = np.zeros(count, "<u4")
        for plane_index, frame in enumerate(planes):
            plane = np.frombuffer(zstandard.decompress(frame), np.uint8)
            values = (
                np.unpackbits(plane, count=count) if self.plane_bits == 1 else plane
            )
            ids |= values.astype("<u4") << plane_index * self.plane_bits
        return ids


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    chunk_ids: int = 2**17,
    plane_bits: int = 8,
) -> "TokenFiles":
    """Write each text's token ids followed by ``end_id`` to a new folder, in ascending order of the integer ``key``.

    A null or empty text produces only ``end_id``, and a long text can span multiple chunks. Rows are not
    deduplicated. Null keys sort first, and rows with equal keys are sorted by text. Other columns are ignored.
    Empty input produces a folder with no chunks.
    """
    spark = docs.sparkSession
    layout = PlaneLayout(
        max(len(vocabulary.tokens) - 1, end_id).bit_length(), plane_bits
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for offset, ids, documents in _iter_chunks(
            _iter_token_ids(batches, vocabulary, end_id), chunk_ids
        ):
            overlapping_docs = pa.ListArray.from_arrays([0, len(documents)], documents)
            columns = {
                "offset": [offset],
                "n_ids": [len(ids)],
                "planes": [layout.compress(ids)],
            }
            yield pa.record_batch(columns | {"documents": overlapping_docs})

    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    sorted_texts = texts.repartitionByRange("key").sortWithinPartitions("key", "text")
    chunks = sorted_texts.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        encode_shard, CHUNK_SCHEMA
    )
    chunks = chunks.selectExpr(
        "spark_partition_id() AS shard",
        "*",
        "transform(planes, p -> length(p)) AS plane_bytes",
    )
    chunks.write.options(**CHUNK_OPTIONS).parquet(f"{folder}/chunks")

    written_chunks = spark.read.parquet(f"{folder}/chunks")
    shard_sizes = dict(written_chunks.groupBy("shard").sum("n_ids").collect())
    shard_starts = lengths_to_offsets(
        [shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=-1) + 1)]
    ).tolist()
    written_chunks.select(
        _global_offset(shard_starts).alias("start"),
        *("n_ids", "shard", "offset", "plane_bytes"),
        F.array_min("documents.key").alias("first_key"),
        F.array_max("documents.key").alias("last_key"),
        F.col("_metadata.file_name").alias("file"),
    ).write.parquet(f"{folder}/index")
    manifest = {
        "key": key,
        "end_id": end_id,
        "chunk_ids": chunk_ids,
        "planes": asdict(layout),
        "shard_starts": shard_starts,
    }
    files.create_text(spark, f"{folder}/manifest.json", json.dumps(manifest))
    return TokenFiles(spark, folder)


class TokenFiles:
    """Reader for the output of ``write_token_files``. Ids are returned as packed little-endian uint32 values."""

    def __init__(self, spark: SparkSession, folder: str):
        manifest = json.loads(files.read_text(spark, f"{folder}/manifest.json"))
        self._spark, self._folder = spark, folder
        self._key = manifest["key"]
        self._layout = PlaneLayout(**manifest["planes"])
        self._starts = manifest["shard_starts"]
        self.n_ids = self._starts[-1]

    def index(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/index")

    def documents(self) -> DataFrame:
        """Return ``(key, start, n_tokens, ids)`` for every document. Only documents that span chunks are shuffled."""
        reassembled = (
            self._parts(whole=False)
            .groupBy("key", "start", "n_tokens")
            .agg(
                F.expr(
                    "aggregate(array_sort(collect_list(struct(part, ids))), X'', (all, p) -> all || p.ids) AS ids"
                )
            )
        )
        docs = self._parts(whole=True).drop("part").unionByName(reassembled)
        return docs.select(F.col("key").alias(self._key), "start", "n_tokens", "ids")

    def ids_between(self, start: int, stop: int) -> DataFrame:
        """Return the stream range ``[start, stop)`` as one ``(start, ids)`` row per chunk. Reads only the files needed."""
        layout = self._layout
        overlap_filter = f"start < {stop} AND start + n_ids > {start}"

        def slice_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
                slice_start = max(start, chunk["start"])
                ids = layout.expand(chunk["planes"], chunk["n_ids"])[
                    slice_start - chunk["start"] : stop - chunk["start"]
                ]
                yield pa.record_batch({"start": [slice_start], "ids": [ids.tobytes()]})

        matching_files = (
            self.index().filter(overlap_filter).select("file").distinct().collect()
        )
        chunks = self._read(
            [f"{self._folder}/chunks/{row.file}" for row in matching_files]
        )
        with_offsets = chunks.select(
            _global_offset(self._starts).alias("start"), "n_ids", "planes"
        )
        return with_offsets.filter(overlap_filter).mapInArrow(
            slice_chunks, "start long, ids binary"
        )

    def _read(self, paths: list[str]) -> DataFrame:
        return self._spark.read.load(paths, "parquet", f"shard int, {CHUNK_SCHEMA}")

    def _parts(self, whole: bool) -> DataFrame:
        """Split chunks by document, returning single-chunk documents if ``whole``, else parts of multi-chunk ones."""
        layout = self._layout

        def split_by_document(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, offset, n_ids, planes, documents in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                keys, offsets, sizes = documents.values.flatten()
                boundaries = np.append(
                    (offsets.to_numpy() - offset.as_py()).clip(0), n_ids.as_py()
                )
                ids = to_binary_array(
                    layout.expand(planes.as_py(), n_ids.as_py()), boundaries
                ).cast(pa.binary())
                columns = [
                    keys,
                    pa.repeat(shard, len(keys)),
                    offsets,
                    sizes,
                    pa.repeat(offset, len(keys)),
                    ids,
                ]
                parts = pa.record_batch(
                    columns, ["key", "shard", "offset", "n_tokens", "part", "ids"]
                )
                yield parts.filter((np.diff(boundaries) == sizes.to_numpy()) == whole)

        schema = (
            "key long, shard int, offset long, n_tokens long, part long, ids binary"
        )
        parts = self._read([f"{self._folder}/chunks"]).mapInArrow(
            split_by_document, schema
        )
        return parts.withColumn("start", _global_offset(self._starts)).drop(
            "shard", "offset"
        )


def _global_offset(shard_starts: Sequence[int]) -> Column:
    """Convert an ``offset`` within a ``shard`` to a global stream offset."""
    return F.expr(f"{array_literal_sql(shard_starts, 'bigint')}[shard] + offset")


def _iter_token_ids(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, end_id: int
) -> Iterator[tuple[np.ndarray, pa.StructArray]]:
    """Yield consecutive batches of a shard's token ids, each with the key, offset and size of its documents."""
    shard_offset = 0
    for batch in batches:
        for row_slice in slice_texts(batch["text"]):
            ids, offsets = vocabulary.encode(batch["text"][row_slice])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            fields = (
                batch["key"][row_slice],
                shard_offset + offsets[:-1],
                np.diff(offsets),
            )
            yield ids, pa.StructArray.from_arrays(fields, ["key", "offset", "size"])
            shard_offset += len(ids)


def _iter_chunks(
    stream: Iterator[tuple[np.ndarray, pa.StructArray]], chunk_size: int
) -> Iterator[tuple[int, np.ndarray, pa.StructArray]]:
    """Split a stream into chunks of ``chunk_size`` ids, yielding each chunk's offset, ids and overlapping documents."""
    offset = 0
    ids = np.empty(0, "<u4")
    pending_documents = []
    for batch_ids, batch_documents in stream:
        ids = np.concatenate((ids, batch_ids))
        documents = pa.concat_arrays([*pending_documents, batch_documents])
        while len(ids) >= chunk_size:
            starts = documents.field("offset").to_numpy()
            sizes = documents.field("size").to_numpy()
            yield offset, ids[:chunk_size], documents.filter(
                starts < offset + chunk_size
            )
            offset, ids, documents = (
                offset + chunk_size,
                ids[chunk_size:],
                documents.filter(starts + sizes > offset + chunk_size),
            )
        pending_documents = [documents]
    if len(ids):
        yield offset, ids, pending_documents[0]
