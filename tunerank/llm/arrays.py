"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 4 * 2**20


def slice_by_size(sizes: pa.Array, max_size: int) -> Iterator[slice]:
    """Yield contiguous row slices whose total size is at most ``max_size``. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, limited by byte size to bound memory use regardless of Spark's batch size."""
    return slice_by_size(pc.binary_length(texts), max_bytes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy binary array with the raw bytes of each segment of ``values``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def binaries_to_matrix(rows: np.ndarray, dtype: type) -> np.ndarray:
    """Decode equal-length binary values into a matrix with one row per value."""
    return np.frombuffer(b"".join(rows), dtype).reshape(len(rows), -1)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each text."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(texts))


def flatten_non_empty(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten lists of strings, dropping empty strings, and return the values with the adjusted list offsets."""
    texts = lists.flatten()
    non_empty = pc.binary_length(texts).to_numpy() > 0
    return (
        texts.filter(non_empty),
        lengths_to_offsets(non_empty)[
            lengths_to_offsets(lists.value_lengths().to_numpy())
        ],
    )


def split_lowercase_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Lowercase the texts, split them on whitespace, and return the flattened words with per-text offsets."""
    words, offsets = flatten_non_empty(
        pc.utf8_split_whitespace(pc.utf8_lower(texts.fill_null("")))
    )
    return words.dictionary_encode(), offsets


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all ``size``-word shingles. Shorter non-empty input forms one shingle."""
    size = min(size, len(word_hashes))
    if not size:
        return word_hashes
    num_shingles = len(word_hashes) - size + 1
    hashes = word_hashes[:num_shingles]
    for offset in range(1, size):
        hashes = mix_bits(hashes) + word_hashes[offset : offset + num_shingles]
    hashes = np.sort(hashes)
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]
