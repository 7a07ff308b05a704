"""A byte-level BPE vocabulary, with pre-tokenization that splits texts into independently encodable fragments."""

import codecs
import json
import os
import re
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tunerank.llm.arrays import to_binary_array, flatten_bytes

DEFAULT_FILE = "byte_bpe_50k.json"

# Suffixes that the byte-level pre-tokenizer keeps attached to a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# One sample per character class: letter, digit and punctuation. A character belongs to the class whose sample
# it forms a single pre-token with, and is whitespace (BLANK) if there is none.
KIND_SAMPLES = "a1!"
BLANK, UNSEEN = len(KIND_SAMPLES), 255

# This byte never occurs in UTF-8, so no merge contains it. It delimits fragments batched into one tokenizer call.
SEPARATOR = b"\xff"
FRAGMENTS_PER_CALL = 32


def _byte_alphabet() -> str:
    """Return the symbols for the 256 bytes in tokenizer files. Only printable bytes map to themselves."""
    symbols = sorted(ByteLevel.alphabet())
    substitutes = (symbol for symbol in symbols if ord(symbol) > 255)
    return "".join(
        chr(byte) if chr(byte) in symbols else next(substitutes) for byte in range(256)
    )


def _validate_tokenizer(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"),
    )
    unsupported += [
        token[key]
        for token in config["added_tokens"]
        for key in ("single_word", "lstrip", "rstrip")
    ]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or model["type"] != "BPE"
        or any(unsupported)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


class Vocabulary:
    """A vocabulary loaded from a ``tokenizers`` file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    The file is read once on the driver and shipped to executors in the task closure.
    """

    def __init__(self, path: str | None = None):
        config = json.loads(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
        )
        _validate_tokenizer(config)
        self._model = json.dumps({"model": config["model"]})
        self._alphabet = _byte_alphabet()
        to_bytes = {ord(symbol): byte for byte, symbol in enumerate(self._alphabet)}
        token_to_id = {
            text.translate(to_bytes).encode("latin-1"): idx
            for text, idx in config["model"]["vocab"].items()
        }
        if (
            any(bytes([byte]) not in token_to_id for byte in range(256))
            or sum(SEPARATOR in token for token in token_to_id) > 1
        ):
            raise ValueError(
                "the vocabulary must hold every single byte, and merge only bytes of UTF-8"
            )
        self._separator_id = token_to_id[SEPARATOR]
        self._specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }

        self._occurs_in_token = np.zeros(2**16, bool)
        self._occurs_in_token[
            _byte_pairs(np.frombuffer(SEPARATOR.join(token_to_id), np.uint8))
        ] = True

        id_to_token = {
            idx: token
            for token, idx in chain(token_to_id.items(), self._specials.items())
        }
        self.tokens = pa.array(
            [id_to_token.get(idx, b"") for idx in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the flattened pre-tokens and special tokens, as ``tokenizers`` splits them, and per-text offsets."""
        return self._split(texts, forced=False)

    def fragments(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Like ``pre_tokens``, but also split between any two bytes that are never adjacent in a token.

        No merge can cross such a forced boundary, so the extra splits do not change the token ids.
        """
        return self._split(texts, forced=True)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Each distinct fragment is encoded only once."""
        fragments, offsets = self.fragments(texts)
        token_ids = self.merge(fragments.dictionary).take(fragments.indices)
        return token_ids.flatten().to_numpy(), token_ids.offsets.to_numpy()[offsets]

    def merge(self, fragments: pa.Array) -> pa.LargeListArray:
        """Apply the BPE merges to each fragment independently and return its token ids."""
        fragments = fragments.cast(pa.binary())
        special_idx = pc.index_in(fragments, pa.array(self._specials, pa.binary()))
        batch_offsets = np.append(
            np.arange(0, len(fragments), FRAGMENTS_PER_CALL), len(fragments)
        )
        # A special token maps to one id, so a single-byte placeholder reserves its slot until it is filled in below.
        batches = pa.LargeListArray.from_arrays(
            batch_offsets, pc.if_else(special_idx.is_valid(), b" ", fragments)
        )
        joined = (
            batch + SEPARATOR
            for batch in pc.binary_join(batches, SEPARATOR).to_pylist()
        )
        symbols = (
            codecs.charmap_decode(batch, "strict", self._alphabet)[0]
            for batch in joined
        )
        encoded = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in symbols
        )
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")

        ends = np.flatnonzero(ids == self._separator_id)
        ids = np.delete(ids, ends)
        offsets = np.append(0, ends - np.arange(len(ends)))
        special_positions = offsets[:-1][
            special_idx.is_valid().to_numpy(zero_copy_only=False)
        ]
        ids[special_positions] = np.array(list(self._specials.values()))[
            special_idx.drop_null().to_numpy()
        ]
        return pa.LargeListArray.from_arrays(offsets, ids)

    def _split(
        self, texts: pa.Array, forced: bool
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        special_spans = self._special_spans(data, offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[offsets] = is_hard_boundary[special_spans] = True
        is_split = _pre_token_starts(data, self._kinds(data), is_hard_boundary)
        if forced:
            is_split[1:-1] |= ~self._occurs_in_token[_byte_pairs(data)]
        for start, end in special_spans:
            is_split[start + 1 : end] = False
        split_offsets = np.flatnonzero(is_split)
        return to_binary_array(
            data, split_offsets
        ).dictionary_encode(), np.searchsorted(split_offsets, offsets)

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._specials, key=len, reverse=True)))
            or b"(?!)"
        )
        spans = [
            match.span()
            for bounds in zip(offsets, offsets[1:])
            for match in pattern.finditer(data.data, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        classes = np.frombuffer(
            bytearray(data).translate(self._kinds_of(np.arange(256)).tobytes()),
            np.uint8,
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = np.repeat(
            self._kinds_of(code_points),
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return classes

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing ``tokenizers`` for uncached ones so that results match its Unicode version."""
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(
            code_points[self._known_kinds[code_points] == UNSEEN]
        ):
            matches = (
                idx
                for idx, sample in enumerate(KIND_SAMPLES)
                if len(split(sample + chr(code_point))) == 1
            )
            self._known_kinds[code_point] = next(matches, BLANK)
        return self._known_kinds[code_points]

    @cached_property
    def _known_kinds(self) -> np.ndarray:
        return np.full(0x110000, UNSEEN, np.uint8)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return Tokenizer.from_str(self._model)


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _pre_token_starts(
    data: np.ndarray, char_classes: np.ndarray, is_hard_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of byte-level pre-token starts for a batch of texts. No rule applies across a hard boundary.

    A pre-token starts where the character class changes, except after a space, which attaches to what follows.
    The last character of a whitespace run is split from the rest, and a contraction from the letters after it.
    """
    is_start = is_hard_boundary.copy()
    is_whitespace = char_classes == BLANK
    is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (data[:-1] != ord(" "))
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
    )
    while (is_continuation_byte := data[last_whitespace] >> 6 == 0b10).any():
        last_whitespace -= is_continuation_byte
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start
