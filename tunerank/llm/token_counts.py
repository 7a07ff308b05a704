"""Count tokens per document without encoding the full documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunerank.llm.arrays import offsets_to_parent_indices, slice_texts
from tunerank.llm.vocabulary import Vocabulary
from tunerank.operators.lineage import materialize

MAX_COMMON_BYTES = 32


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    key: str = "doc_id",
    text: str = "text",
    max_common: int = 500_000,
) -> DataFrame:
    """Return ``(key, n_bytes, n_tokens)`` for every row: the length of its text in UTF-8 bytes and in tokens.

    Piece counts are computed once per distinct pre-token, joined to each document's pre-token frequencies, and
    summed. Up to ``max_common`` of the most frequent short pre-tokens are sent to every task for a map-side join.
    They cover all hot keys and nearly all rows, so only the remaining rare pre-tokens need a shuffle join.

    Null and empty texts count as 0, and texts are never truncated. Duplicate rows and rows that share a key,
    including null, are counted separately. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(F.col(key).alias("key"), F.make_valid_utf8(text).alias("text"))
    piece_counts = materialize(count_pre_token_pieces(texts, vocabulary))
    # Unlike a row number, this hash is stable across task retries. Only duplicates within a partition share it.
    hashed_texts = texts.withColumn("mark", F.xxhash64("text", F.spark_partition_id()))
    frequencies = _count_pre_tokens_per_document(
        hashed_texts, vocabulary, _get_frequent_pre_tokens(piece_counts, max_common)
    )
    # Subtotal rows have a null pre-token. Salt their join key to avoid skew; it is invalid UTF-8, so it never matches.
    salted_key = F.expr("coalesce(pre_token, concat(X'FF', binary(string(mark))))")
    return (
        frequencies.withColumns(
            {"is_subtotal": F.isnull("pre_token"), "pre_token": salted_key}
        )
        .join(piece_counts.drop("uses"), "pre_token", "left")
        .groupBy("key", "mark")
        .agg(
            F.count_if("is_subtotal").alias("copies"),
            F.max("n_bytes").alias("n_bytes"),
            F.expr("sum(uses * coalesce(pieces, 1)) AS total"),
        )
        .selectExpr(
            "key",
            "n_bytes",
            "explode(array_repeat(total DIV copies, int(copies))) AS n_tokens",
        )
        .toDF(key, "n_bytes", "n_tokens")
    )


def count_pre_token_pieces(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Return ``(pre_token, uses, pieces)``: the bytes, frequency and token count of each distinct pre-token."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch[0]):
                pre_tokens, _ = vocabulary.pre_tokens(batch[0][row_slice])
                counts = np.bincount(pre_tokens.indices.to_numpy())
                yield pa.record_batch(
                    {
                        "pre_token": pre_tokens.dictionary.cast(pa.binary()),
                        "uses": counts,
                    }
                )

    @F.arrow_udf("long")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return vocabulary.merge(pre_tokens).value_lengths()

    partial_counts = docs.select(text).mapInArrow(
        count_occurrences, "pre_token binary, uses long"
    )
    return (
        partial_counts.groupBy("pre_token")
        .agg(F.sum("uses").alias("uses"))
        .withColumn("pieces", count_pieces("pre_token"))
    )


def _get_frequent_pre_tokens(piece_counts: DataFrame, limit: int) -> pa.Table:
    """Collect frequent short pre-tokens, using the lowest power-of-two ``uses`` cutoff that keeps at most ``limit``."""
    candidates = piece_counts.filter(
        F.length("pre_token") <= MAX_COMMON_BYTES
    ).withColumn("octave", F.floor(F.log2("uses")))
    cumulative_count, min_bucket = 0, 64
    for bucket, count in sorted(
        candidates.groupBy("octave").count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count <= limit:
            min_bucket = bucket
    return (
        candidates.filter(F.col("octave") >= min_bucket)
        .select("pre_token", "pieces")
        .toArrow()
        .combine_chunks()
    )


def _count_pre_tokens_per_document(
    texts: DataFrame, vocabulary: Vocabulary, frequent: pa.Table
) -> DataFrame:
    """For each document, return the ``uses`` of each rare pre-token and one token subtotal row for the frequent ones."""

    def count_slice(
        keys: pa.Array, hashes: pa.Array, values: pa.Array
    ) -> Iterator[list]:
        pre_tokens, offsets = vocabulary.pre_tokens(values)
        dictionary = pre_tokens.dictionary.cast(pa.binary())
        pairs, counts = np.unique(
            offsets_to_parent_indices(offsets) << 32 | pre_tokens.indices.to_numpy(),
            return_counts=True,
        )
        doc_indices = pairs >> 32
        dict_indices = pairs & 0xFFFFFFFF
        piece_counts = (
            frequent["pieces"]
            .take(pc.index_in(dictionary, frequent["pre_token"]))
            .fill_null(0)
            .to_numpy()[dict_indices]
        )
        subtotals = np.bincount(doc_indices, counts * piece_counts, len(keys)).astype(
            np.int64
        )
        byte_lengths = pc.binary_length(values).fill_null(0).cast("int64")
        yield [keys, hashes, pa.nulls(len(keys), pa.binary()), subtotals, byte_lengths]
        rare_indices = np.flatnonzero(piece_counts == 0)
        doc_columns = keys.take(doc_indices[rare_indices]), hashes.take(
            doc_indices[rare_indices]
        )
        yield [
            *doc_columns,
            dictionary.take(dict_indices[rare_indices]),
            counts[rare_indices],
            np.zeros(len(rare_indices), np.int64),
        ]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"]):
                for columns in count_slice(
                    batch["key"][row_slice],
                    batch["mark"][row_slice],
                    batch["text"][row_slice],
                ):
                    yield pa.record_batch(
                        columns, ["key", "mark", "pre_token", "uses", "n_bytes"]
                    )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        count_partition,
        f"key {key_type}, mark long, pre_token binary, uses long, n_bytes long",
    )
