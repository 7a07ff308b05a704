"""Split blocks of JSON text into objects, processing each block independently.

Object boundaries in a block depend only on the parser state at its start: whether it is inside a string, and the
brace depth. Each block records its change to both, so running totals over one row per block give that state.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Serialize this module with the task closure so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark reads materialized rows in batches of several thousand, so blocks must stay small.
BLOCK_BYTES = 16 * 2**10

_QUOTE, _OPEN, _CLOSE = b'"{}'
_SPLIT_METADATA_COLUMNS = ["file", "file_size", "split"]


def text_blocks(fragments_df: DataFrame) -> DataFrame:
    """Concatenate consecutive ``value`` fragments into blocks, restoring the closing braces they were split on.

    Each block has its ``text``, its ``size`` in bytes, its unescaped quote count (``own_quotes``), and its net change
    in brace depth if it starts outside a string (``rise_from_outside``) or inside one (``rise_from_string``).
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, values = _block_starts(batch), batch["value"].to_numpy(
                zero_copy_only=False
            )
            texts = (
                b"}".join([*values[start:stop], b""])
                for start, stop in pairwise([*starts, len(values)])
            )
            metadata_rows = (
                batch.select(_SPLIT_METADATA_COLUMNS).take(starts).to_pylist()
            )
            yield pa.RecordBatch.from_pylist(
                [row | _summary(text) for row, text in zip(metadata_rows, texts)]
            )

    stats_ddl = (
        "size long, own_quotes long, rise_from_outside long, rise_from_string long"
    )
    binary_df = fragments_df.selectExpr(
        *_SPLIT_METADATA_COLUMNS, "binary(value) AS value"
    )
    return binary_df.mapInArrow(
        build_blocks,
        f"file string, file_size long, split long, text binary, {stats_ddl}",
    )


def split_after_objects(
    text_column: str, open_quotes_column: str, open_braces_column: str
) -> Column:
    """Split a block's text after each closing brace that ends a top-level object.

    The first part may have started in an earlier block. The last part, which may be empty, continues in the next.
    """

    @F.arrow_udf("array<binary>")
    def split_blocks(
        texts: pa.Array, open_quotes: pa.Array, open_braces: pa.Array
    ) -> pa.Array:
        blocks = zip(texts, open_quotes, open_braces)
        return pa.array(
            [_parts(*(value.as_py() for value in block)) for block in blocks],
            pa.list_(pa.binary()),
        )

    return split_blocks(text_column, open_quotes_column, open_braces_column)


def _block_starts(batch: pa.RecordBatch) -> list[int]:
    """Return each block's first row index. Its fragments share a split and start in one ``BLOCK_BYTES`` range."""
    sizes = pc.binary_length(batch["value"]).to_numpy() + 1
    keys = (
        batch["file"],
        batch["split"],
        pa.array((np.cumsum(sizes) - sizes) // BLOCK_BYTES),
    )
    is_boundary = np.any(
        [
            pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ],
        axis=0,
    )
    return [0, *np.flatnonzero(is_boundary) + 1]


def _find_braces_and_quotes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offset, cumulative quote count and depth delta (1, -1 or 0) of each brace and unescaped quote."""
    masked_bytes = np.frombuffer(
        text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    offsets = np.flatnonzero(
        (masked_bytes == _QUOTE) | (masked_bytes == _OPEN) | (masked_bytes == _CLOSE)
    )
    tokens = masked_bytes[offsets]
    return (
        offsets,
        np.cumsum(tokens == _QUOTE),
        (tokens == _OPEN).astype(np.int64) - (tokens == _CLOSE),
    )


def _summary(text: bytes) -> dict:
    _, quote_counts, depth_deltas = _find_braces_and_quotes(text)
    return {
        "text": text,
        "size": len(text),
        "own_quotes": quote_counts[-1],
        "rise_from_outside": depth_deltas[quote_counts % 2 == 0].sum(),
        "rise_from_string": depth_deltas[quote_counts % 2 == 1].sum(),
    }


def _parts(text: bytes, open_quotes: int, open_braces: int) -> list[bytes]:
    offsets, quote_counts, depth_deltas = _find_braces_and_quotes(text)
    depth_deltas[(open_quotes + quote_counts) % 2 == 1] = 0
    end_offsets = (
        offsets[(depth_deltas < 0) & (open_braces + np.cumsum(depth_deltas) == 0)] + 1
    )
    return [
        text[start:stop]
        for start, stop in pairwise([0, *end_offsets.tolist(), len(text)])
    ]
