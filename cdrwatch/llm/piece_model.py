"""Load the vocabulary from a SentencePiece model file."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

SPACE_MARK = "▁"

# Enum values and field numbers from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
PIECES, TRAINER, NORMALISER = 1, 2, 3
TEXT, SCORE, KIND = 1, 2, 3
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
BEGIN_ID = 41
END_ID = 42
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
MARK_SPACES = 5
MERGE_TYPE = 2


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (data[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
        if data[offset - 1] < 0x80:
            return value, offset


def _iter_proto_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protobuf message."""
    offset = 0
    while offset < len(data):
        tag, offset = _read_varint(data, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(data, offset)
        else:
            length, offset = (
                _read_varint(data, offset)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, offset)
            )
            value = data[offset : offset + length]
            offset = offset + length
        yield tag >> 3, value


@dataclass(frozen=True)
class PieceModel:
    """SentencePiece pieces indexed by id, with space markers replaced by spaces. Higher scores merge first."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    begin_id: int
    end_id: int
    dummy_prefix: bool
    unknown_surface: str

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "PieceModel":
        """Load a BPE model with byte fallback and no normalisation. Raise ValueError for any other model.

        `name` is a path or a file name in `folder`, which defaults to the TOKENIZER_DIR environment variable.
        """
        fields = list(
            _iter_proto_fields(
                Path(folder or os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()
            )
        )
        trainer, normaliser = (
            dict(_iter_proto_fields(dict(fields).get(number, b"")))
            for number in (TRAINER, NORMALISER)
        )
        entries = [
            dict(_iter_proto_fields(value))
            for number, value in fields
            if number == PIECES
        ]
        model = cls(
            pieces=[entry[TEXT].decode().replace(SPACE_MARK, " ") for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=[entry.get(KIND, NORMAL) for entry in entries],
            begin_id=trainer.get(BEGIN_ID, 1),
            end_id=trainer.get(END_ID, 2),
            dummy_prefix=bool(normaliser.get(DUMMY_PREFIX, 1)),
            unknown_surface=trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )
        vocabulary = model.vocabulary()
        requirements = {
            "merges": trainer.get(MODEL_TYPE) == MERGE_TYPE,
            "byte fallback": trainer.get(BYTE_FALLBACK),
            "no normalisation": not normaliser.get(CHARACTER_MAP)
            and not normaliser.get(SQUEEZE_SPACES, 1),
            "spaces marked as prefixes": normaliser.get(MARK_SPACES, 1)
            and not trainer.get(SPACE_AS_SUFFIX),
            "no user-defined or unused pieces": set(model.kinds)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
            "a piece for each character of a piece": set("".join(vocabulary))
            <= vocabulary.keys(),
            "begin and end ids": max(model.begin_id, model.end_id) < len(entries),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(
                f"{name} is not supported; a model needs {', '.join(unmet)}"
            )
        return model

    def vocabulary(self) -> dict[str, int]:
        """Map each normal (mergeable) piece to its token id."""
        return {
            piece: token_id
            for token_id, (piece, kind) in enumerate(zip(self.pieces, self.kinds))
            if kind == NORMAL
        }

    def byte_ids(self) -> dict[int, int]:
        """Map each byte value to its byte-fallback token id."""
        return {
            int(self.pieces[token_id][3:5], 16): token_id
            for token_id, kind in enumerate(self.kinds)
            if kind == BYTE
        }
