"""SentencePiece encoding with a table of prefixes, and decoding.

A sequence of tokens is what merging gives for its text exactly if every two neighbours are compatible, which is
to say that merging their joined text gives those two tokens back. So each prefix of a text has just one last token:
among the pieces that end there, the one that is compatible with the last token of what comes before it. An
automaton lists those pieces in one pass, and the ids are read off the table from the end. No merge loop runs over
a text, and the time is linear in its length.
"""

import math
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cdrwatch.llm.batches import unflatten_bytes, flatten_bytes, objects, make_text_udf
from cdrwatch.llm.columns import column, sanitize_text, with_struct_fields
from cdrwatch.llm.piece_model import CONTROL, NORMAL, SPACE_MARK, UNKNOWN, PieceModel

MAX_CACHE_ENTRIES = 400_000
MAX_CACHED_CHARS = 32
ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class Encoder:
    """The tables that one task encodes with."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.ids = model.vocabulary()
        self.byte_ids = model.byte_ids()
        self.scores = {piece: model.scores[no] for piece, no in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()
        # No token spans two bytes that are neighbours in no piece, so a text can be cut between them.
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True
        data, offsets = flatten_bytes(pa.array(list(self.ids)))
        inner = np.setdiff1d(np.arange(len(data)), offsets)
        self.joined[data[inner - 1], data[inner]] = True
        self.histories = {}
        self.pairs = {}
        self.segments = {}

    def _history(self, piece: str) -> list[tuple[float, str, str]] | None:
        """How a piece's characters merge: before each step, its score and the first and last symbol.

        The final state has the score minus infinity. A piece that merging doesn't arrive at has no history.
        """
        if piece not in self.histories:
            symbols, states = list(piece), []
            while True:
                scores = [
                    self.scores.get(left + right, -math.inf)
                    for left, right in zip(symbols, symbols[1:])
                ]
                best = max(scores, default=-math.inf)
                states.append((best, symbols[0], symbols[-1]))
                if best == -math.inf:
                    break
                at = scores.index(best)
                symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            self.histories[piece] = states if len(symbols) == 1 else None
        return self.histories[piece]

    def _compatible(self, left: str, right: str) -> bool:
        """Replay both histories side by side, and see whether a merge across the border ever comes first.

        Of merges with equal scores, the leftmost comes first. An empty `left` is the start of a text.
        """
        if (later := self._history(right)) is None or not left:
            return later is not None
        earlier, i, j = self._history(left), 0, 0
        while True:
            (left_score, _, last), (right_score, first, _) = earlier[i], later[j]
            across = self.scores.get(last + first, -math.inf)
            if across > left_score and across >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _encode_segment(self, segment: str) -> bytes:
        """Fill the table of last tokens, then walk it backwards. A character outside the vocabulary has none."""
        last = [""] * (len(segment) + 1)
        pairs = self.pairs
        for end, (piece, length) in self.automaton.iter(segment):
            if not last[end + 1]:
                pair = last[end + 1 - length], piece
                if (fits := pairs.get(pair)) is None:
                    fits = pairs[pair] = self._compatible(*pair)
                if fits:
                    last[end + 1] = piece
        ids, end = [], len(segment)
        while end:
            if piece := last[end]:
                ids.append(self.ids[piece])
            else:
                ids.extend(
                    self.byte_ids[byte] for byte in segment[end - 1].encode()[::-1]
                )
            end -= len(piece) or 1
        packed = array("I", ids[::-1]).tobytes()
        if len(segment) <= MAX_CACHED_CHARS:
            self.segments[segment] = packed
        return packed

    def packed_ids(self, texts: pa.Array) -> pa.Array:
        """Each text's ids, begin and end included, as little-endian 32-bit integers. A segment is encoded once."""
        for memory in (self.pairs, self.segments):
            if len(memory) > MAX_CACHE_ENTRIES:
                memory.clear()
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        if self.model.dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")
            )
        data, offsets = flatten_bytes(texts)
        is_cut = np.ones(len(data) + 1, bool)
        is_cut[1:-1] = ~self.joined.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        segments = unflatten_bytes(data, cuts).dictionary_encode()
        distinct = objects(segments.dictionary.cast(pa.large_string()))
        encoded = [
            self.segments.get(segment) or self._encode_segment(segment)
            for segment in distinct
        ]
        ids, bounds = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(segments.indices)
        )
        bodies = unflatten_bytes(ids, bounds[np.searchsorted(cuts, offsets)]).cast(
            pa.binary()
        )
        begin, end = (
            no.to_bytes(4, "little") for no in (self.model.begin_id, self.model.end_id)
        )
        return pc.binary_join_element_wise(begin, bodies, end, b"")


class Decoder:
    """The tables that one task decodes with."""

    def __init__(self, model: PieceModel):
        fixed = {CONTROL: "", UNKNOWN: model.unknown_surface}
        surfaces = [
            fixed.get(kind, piece).encode()
            for piece, kind in zip(model.pieces, model.kinds)
        ]
        for byte, no in model.byte_ids().items():
            surfaces[no] = bytes([byte])
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.unknown_id = model.kinds.index(UNKNOWN)
        self.is_control = np.equal(model.kinds, CONTROL)
        spaced = [
            model.dummy_prefix and piece.startswith(" ") for piece in model.pieces
        ]
        self.has_dummy_prefix = np.equal(model.kinds, NORMAL) & spaced

    @staticmethod
    def _text(data: bytes) -> str:
        try:
            return data.decode()
        except UnicodeDecodeError:
            return ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))

    def texts(self, packed: pa.Array) -> pa.Array:
        """The text of each run of packed ids. Control ids print nothing, but end a run of bytes."""
        raw, offsets = flatten_bytes(packed)
        ids = np.frombuffer(raw.tobytes(), "<u4")
        offsets = offsets // 4
        ids = np.where(ids < len(self.surfaces), ids, self.unknown_id)
        data, bounds = flatten_bytes(self.surfaces.take(ids))
        texts = []
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            is_control = self.is_control[ids[start:stop]]
            if is_control.all():
                texts.append("")
                continue
            first = is_control.argmin()
            edges = bounds[
                [
                    start + first,
                    *(start + first + np.flatnonzero(is_control[first:])),
                    stop,
                ]
            ]
            edges[0] += self.has_dummy_prefix[ids[start + first]]
            texts.append(
                "".join(
                    self._text(data[low:high].tobytes())
                    for low, high in zip(edges, edges[1:])
                )
            )
        return pa.array(texts, pa.string())


def encode(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Add `ids`, the token ids of each whole text between the begin and end ids, as the sentencepiece library gives.

    A null text is empty and gets just those two. Repeated rows are encoded one by one, and nothing is shuffled.
    """

    def prepare():
        encoder = Encoder(model)

        def id_lists(texts: pa.Array) -> pa.Array:
            raw, offsets = flatten_bytes(encoder.packed_ids(texts))
            return pa.ListArray.from_arrays(
                (offsets // 4).astype(np.int32), np.frombuffer(raw.tobytes(), "<i4")
            )

        return id_lists

    return docs.withColumn(
        "ids", make_text_udf(prepare, "array<int>")(sanitize_text(text))
    )


def decode(rows: DataFrame, model: PieceModel, ids: str = "ids") -> DataFrame:
    """Add `decoded`, the text of any array of ids, as the sentencepiece library gives.

    A null array is empty. A null id, or one that the model doesn't have, reads as the unknown piece.
    """

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        for lists in batches:
            offsets = np.concatenate(
                [[0], np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())]
            )
            values = (
                lists.flatten()
                .fill_null(-1)
                .to_numpy()
                .clip(-1, len(model.pieces))
                .astype("<i4")
            )
            yield decoder.texts(unflatten_bytes(values.view(np.uint8), 4 * offsets))

    return rows.withColumn("decoded", decode_batches(column(ids).cast("array<bigint>")))


def round_trip(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """`encode` and `decode` in one pass: add `packed_ids`, as little-endian 32-bit integers, and `decoded`."""

    def prepare():
        encoder, decoder = Encoder(model), Decoder(model)

        def both(texts: pa.Array) -> pa.Array:
            packed = encoder.packed_ids(texts)
            return pa.StructArray.from_arrays(
                [packed, decoder.texts(packed)], ["packed_ids", "decoded"]
            )

        return both

    return with_struct_fields(
        docs,
        make_text_udf(prepare, "packed_ids binary, decoded string")(
            sanitize_text(text)
        ),
    )
