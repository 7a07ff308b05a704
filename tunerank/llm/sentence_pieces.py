"""SentencePiece encoding and decoding as column functions, using backtracking instead of iterative BPE merges.

A piece sequence is the BPE encoding of its text if and only if every adjacent pair is the BPE encoding of that pair's
text. The encoder therefore picks the longest piece compatible with the previous one, and backtracks if there is none.
Only one valid sequence ends at any position, so failed positions are never retried and encoding takes linear time.
The ids match those of the ``sentencepiece`` library without BOS/EOS ids or sampling.

Rows are processed independently, without a shuffle. Duplicate rows get identical results, empty input gives empty
output, other columns are unchanged, and texts are never truncated. Null is treated as an empty text and has no ids.
When merge scores tie, the leftmost merge is applied first.
"""

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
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
from tunerank.llm.piece_model import SPACE_MARK, PieceModel

# Per-task limits: entries in each of the fragment and piece-pair caches, and the size of a cached fragment.
MAX_CACHE_ENTRIES = 2**18
MAX_CACHED_FRAGMENT_BYTES = 48

_NO_MERGE = float("-inf")
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(text: Column | str, model: PieceModel) -> Column:
    """Encode a text as an array of token ids. Out-of-vocabulary characters fall back to byte ids."""

    @F.arrow_udf("array<int>")
    def pieces_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encoded(batches, model)

    return pieces_encode(F.make_valid_utf8(text))


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text. Null and out-of-range ids are skipped; invalid bytes become U+FFFD."""

    @F.arrow_udf("string")
    def pieces_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        for id_lists in batches:
            yield from (
                decoder.decode(id_lists[row_slice])
                for row_slice in slice_by_size(
                    id_lists.value_lengths(), SLICE_BYTES // 4
                )
            )

    return pieces_decode(ids)


def round_trip(text: Column | str, model: PieceModel) -> Column:
    """Encode and decode a text in a single UDF call, returning a struct of its ``ids`` and the ``decoded`` text."""

    @F.arrow_udf("ids array<int>, decoded string")
    def pieces_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        for ids in _encoded(batches, model):
            yield pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], ["ids", "decoded"]
            )

    return pieces_round_trip(F.make_valid_utf8(text))


def _encoded(batches: Iterator[pa.Array], model: PieceModel) -> Iterator[pa.ListArray]:
    encoder = Encoder(model)
    return (
        encoder.encode(texts[row_slice])
        for texts in batches
        for row_slice in slice_texts(texts)
    )


def is_valid_piece_pair(scores: dict[str, float], left: str, right: str) -> bool:
    """Return whether BPE-encoding ``left + right`` reproduces the same two pieces. ``left`` may be empty."""
    symbols = list(left + right)
    merge_scores = [
        scores.get(first + second, _NO_MERGE) for first, second in pairwise(symbols)
    ]
    n_left_symbols = len(left)
    while (best_score := max(merge_scores, default=_NO_MERGE)) > _NO_MERGE:
        pos = merge_scores.index(best_score)
        if pos == n_left_symbols - 1:
            return False
        n_left_symbols -= pos < n_left_symbols
        symbols[pos] += symbols.pop(pos + 1)
        del merge_scores[pos]
        if pos:
            merge_scores[pos - 1] = scores.get(
                symbols[pos - 1] + symbols[pos], _NO_MERGE
            )
        if pos < len(merge_scores):
            merge_scores[pos] = scores.get(symbols[pos] + symbols[pos + 1], _NO_MERGE)
    return len(symbols) == 1 + bool(left)


class Encoder:
    """Per-task encoder using an Aho-Corasick automaton, with bounded caches for piece pairs and text fragments."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in model.ids:
            self._automaton.add_word(piece[::-1])
        self._automaton.make_automaton()
        self._are_compatible = lru_cache(MAX_CACHE_ENTRIES)(
            lambda left, right: is_valid_piece_pair(model.scores, left, right)
        )
        self._remembered: dict[bytes, bytes] = {}

        piece_bytes = np.frombuffer(b"\xff".join(map(str.encode, model.ids)), np.uint8)
        self._may_join = np.zeros((256, 256), bool)
        self._may_join[piece_bytes[:-1], piece_bytes[1:]] = self._may_join[
            :, 0x80:0xC0
        ] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text, splitting it at boundaries that no piece spans because such fragments repeat often."""
        texts = pc.replace_substring(texts.fill_null(""), SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_replace_slice(texts, 0, 0, self._model.prefix),
        )
        data, offsets = flatten_bytes(prefixed)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._may_join[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        fragments = to_binary_array(data, boundaries).dictionary_encode()
        get_cached = self._remembered.get
        distinct_fragments = fragments.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = pa.array(
            [
                get_cached(fragment) or self._learn(fragment)
                for fragment in distinct_fragments
            ],
            pa.large_binary(),
        )
        ids, byte_offsets = flatten_bytes(packed_ids.take(fragments.indices))
        id_offsets = (byte_offsets[np.searchsorted(boundaries, offsets)] // 4).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(id_offsets, ids.view(np.int32))

    def split(self, text: str) -> list[str]:
        """Split a text into pieces. Each out-of-vocabulary character becomes a separate element."""
        # In the reversed text, a match ends where its piece starts. Matches at each position are ordered longest first.
        n_chars = len(text)
        are_compatible = self._are_compatible
        match_lengths = [[] for _ in text]
        for end, length in self._automaton.iter(text[::-1]):
            match_lengths[~end].append(length)

        failed_bitset = bytearray(n_chars // 8 + 1)
        pieces = [""]
        pos = 0
        while pos < n_chars:
            for length in match_lengths[pos] or (1,):
                end = pos + length
                if not failed_bitset[end >> 3] >> (end & 7) & 1 and are_compatible(
                    pieces[-1], piece := text[pos:end]
                ):
                    pieces.append(piece)
                    pos = end
                    break
            else:
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                pos -= len(pieces.pop())
        return pieces[1:]

    def _learn(self, fragment: bytes) -> bytes:
        piece_to_id = self._model.ids
        byte_ids = self._model.byte_ids
        ids = array("i")
        for piece in self.split(fragment.decode()):
            if piece in piece_to_id:
                ids.append(piece_to_id[piece])
            else:
                ids.extend(byte_ids[byte] for byte in piece.encode())
        packed_ids = ids.tobytes()
        if len(fragment) <= MAX_CACHED_FRAGMENT_BYTES:
            if len(self._remembered) == MAX_CACHE_ENTRIES:
                self._remembered.clear()
            self._remembered[fragment] = packed_ids
        return packed_ids


class Decoder:
    """Concatenates the surface forms of token ids and strips the leading space added during encoding."""

    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._is_control = np.array([not surface for surface in model.surfaces])
        self._prefix_size = np.zeros(len(model.surfaces), np.int64)
        self._prefix_size[
            [
                piece_id
                for piece, piece_id in model.ids.items()
                if piece[0] == model.prefix
            ]
        ] = 1

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_valid = (ids >= 0) & (ids < len(self._surfaces))
        ids = ids[is_valid]
        offsets = lengths_to_offsets(is_valid)[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        control_indices = np.flatnonzero(self._is_control[ids])

        texts = []
        for (start, stop), row_controls in zip(
            pairwise(offsets),
            np.split(control_indices, np.searchsorted(control_indices, offsets[1:])),
        ):
            # Control ids produce no text, but bytes on either side of one must not combine into a single character.
            spans = [
                (prev + 1, end)
                for prev, end in pairwise([start - 1, *row_controls, stop])
                if end > prev + 1
            ]
            segments = [
                data[byte_offsets[first] : byte_offsets[end]] for first, end in spans
            ]
            if segments:
                segments[0] = segments[0][self._prefix_size[ids[spans[0][0]]] :]
            texts.append("".join(map(_decode_utf8, segments)))
        return pa.array(texts, pa.string())


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return str(data.data, "utf-8")
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "�", str(data.data, "utf-8", "surrogateescape")
        )
