"""BPE encoding and decoding as column functions, using forced-boundary splitting.

Text is split at boundaries that no merge can cross (see ``Vocabulary.fragments``). Short fragments repeat far more
often than full texts, so each distinct fragment is encoded once per batch slice and its ids are reused.
The ids exactly match those of the ``tokenizers`` library without added special tokens, truncation or padding.

Rows are processed independently, with no shuffle. Duplicate rows get identical results, empty input gives empty
output, other columns are unchanged, and texts of any length are encoded in full. Nulls are treated as empty.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tunerank.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    slice_by_size,
    slice_texts,
)
from tunerank.llm.vocabulary import Vocabulary


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as an array of token ids. Special token strings are encoded as their special token ids."""

    @F.arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids, offsets in _encoded(batches, vocabulary):
            yield pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))

    return bpe_encode(F.make_valid_utf8(text))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""

    @F.arrow_udf("string")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = batch.value_lengths().fill_null(0)
            for row_slice in slice_by_size(lengths, SLICE_BYTES // 4):
                flat_ids = batch[row_slice].flatten().fill_null(-1).to_numpy()
                yield _decode_ids(
                    flat_ids,
                    lengths_to_offsets(lengths[row_slice].to_numpy()),
                    vocabulary,
                )

    return bpe_decode(ids)


def encode_and_decode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of the token ``ids``, packed as little-endian unsigned 32-bit integers, and the ``decoded``
    text. Combines ``encode`` and ``decode`` in a single round trip to the Python worker.
    """

    @F.arrow_udf("ids binary, decoded string")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids, offsets in _encoded(batches, vocabulary):
            fields = to_binary_array(ids, offsets).cast(pa.binary()), _decode_ids(
                ids, offsets, vocabulary
            )
            yield pa.StructArray.from_arrays(fields, ["ids", "decoded"])

    return bpe_round_trip(F.make_valid_utf8(text))


def _encoded(
    batches: Iterator[pa.Array], vocabulary: Vocabulary
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        vocabulary.encode(texts[row_slice])
        for texts in batches
        for row_slice in slice_texts(texts)
    )


def _decode_ids(
    ids: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> pa.Array:
    is_unknown = (ids < 0) | (ids >= len(vocabulary.tokens))
    data, token_offsets = flatten_bytes(
        vocabulary.tokens.take(pa.array(ids, mask=is_unknown))
    )
    texts = to_binary_array(data, token_offsets[offsets]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())
