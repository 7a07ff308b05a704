"""Load the vocabulary from a SentencePiece model file."""

import os
import struct
from collections.abc import Iterator
from pathlib import Path

DEFAULT_MODEL = "piece_bpe_32k.model"

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Field numbers and enum values from the model's protobuf schema.
PIECE, TRAINER, NORMALIZER, DENORMALIZER = 1, 2, 3, 5
TEXT, SCORE, KIND = 1, 2, 3
MODEL_TYPE, SPACE_AS_SUFFIX, BYTE_FALLBACK, UNKNOWN_SURFACE = 3, 24, 35, 44
CHARACTER_MAP, DUMMY_PREFIX, REMOVE_EXTRA_SPACES, ESCAPE_SPACES = 2, 3, 4, 5
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE = 2


class PieceModel:
    """A SentencePiece BPE model with byte fallback, by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.

    The file is read once on the driver, and the vocabulary is serialized with the task closure. ``ids`` and
    ``scores`` are keyed by the text of each normal piece, with spaces unescaped. ``surfaces`` maps each id to its
    decoded bytes. Non-BPE models, and models with normalisation or user-defined pieces, raise ``ValueError``.
    """

    def __init__(self, path: str | None = None):
        fields = list(
            _fields(
                Path(
                    path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
                ).read_bytes()
            )
        )
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == PIECE
        ]
        specs = {
            field_number: dict(_fields(value))
            for field_number, value in fields
            if field_number != PIECE
        }
        trainer, normalizer, denormalizer = (
            specs.get(field, {}) for field in (TRAINER, NORMALIZER, DENORMALIZER)
        )
        unsupported_options = (
            normalizer.get(CHARACTER_MAP),
            denormalizer.get(CHARACTER_MAP),
            normalizer.get(REMOVE_EXTRA_SPACES, True),
            not normalizer.get(ESCAPE_SPACES, True),
            trainer.get(SPACE_AS_SUFFIX),
        )
        if (
            trainer.get(MODEL_TYPE) != BPE
            or not trainer.get(BYTE_FALLBACK)
            or any(unsupported_options)
        ):
            raise ValueError(
                "only BPE models with byte fallback and without normalisation are supported"
            )

        self.prefix = " " if normalizer.get(DUMMY_PREFIX, True) else ""
        self.ids = {}
        self.scores = {}
        self.byte_ids = {}
        self.surfaces = []
        for piece_id, piece in enumerate(pieces):
            piece_type = piece.get(KIND, NORMAL)
            text = piece[TEXT].decode().replace(SPACE_MARK, " ")
            if piece_type == NORMAL:
                self.ids[text], self.scores[text] = piece_id, piece.get(SCORE, 0.0)
                surface = text.encode()
            elif piece_type == BYTE:
                surface = bytes([int(text.strip("<>"), 16)])
                self.byte_ids[surface[0]] = piece_id
            elif piece_type == UNKNOWN:
                surface = trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode())
            elif piece_type == CONTROL:
                surface = b""
            else:
                raise ValueError(
                    "models with user-defined or unused pieces are not supported"
                )
            self.surfaces.append(surface)
        if not set(" ".join(self.ids)) <= self.ids.keys():
            raise ValueError("every character of a piece must be a piece itself")


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield ``(field_number, value)`` pairs from a protobuf message. Only varints, floats and bytes are supported."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        elif wire_type == 2:
            size = read_varint()
            offset += size
            yield field_number, message[offset - size : offset]
        elif wire_type == 5:
            offset += 4
            yield field_number, struct.unpack_from("<f", message, offset - 4)[0]
        else:
            raise ValueError("this is not a SentencePiece model")
