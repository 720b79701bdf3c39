"""Tests that encoding and decoding exactly match the sentencepiece library."""

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from cdrwatch.llm import pieces, queries
from cdrwatch.llm.piece_model import PieceModel
from tests.llm.helpers import (
    collect_by_id,
    make_numbered_documents,
    generate_text,
    read_stored_rows,
    table,
    with_conflicting_columns,
)

MODEL = PieceModel.load(queries.TOKENIZER)
MODEL_PATH = Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_file=str(MODEL_PATH))
ENCODER = pieces.Encoder(MODEL)
DECODER = pieces.Decoder(MODEL)
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n",
        "a",
        "▁",
        "▁▁a ▁b",
        "<s></s><unk><0x41>",
        "\0\ufeff�",
        "é\u0301 😀𐍈 日本語のテキスト Привет",
    ),
    *(" " * n + "x" + " " * n for n in (2, 3, 15, 16, 17, 33)),
    *(
        "a" * 5_001,
        "=" * 777 + "\r\n\t" + "-" * 100,
        "abab" * 300,
        generate_text(1, 250_000),
    ),
]


def expected_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_bos=True, add_eos=True)


def encode_texts(texts: list[str]) -> list[list[int]]:
    return [
        np.frombuffer(packed, "<u4").tolist()
        for packed in ENCODER.packed_ids(pa.array(texts)).to_pylist()
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁aeinrst.=-\né"), min_size=1, max_size=5))
def test_encoding_arbitrary_text_matches_sentencepiece(texts):
    assert encode_texts(texts) == list(map(expected_ids, texts))


def test_encoding_concatenated_pieces_matches_sentencepiece():
    rng = random.Random(0)
    vocabulary = list(MODEL.vocabulary())
    texts = ["".join(rng.choices(vocabulary, k=4)) for _ in range(20_000)] + vocabulary
    assert encode_texts(texts) == list(map(expected_ids, texts))


def test_decoding_random_ids_matches_sentencepiece(spark):
    rng = random.Random(0)
    id_pools = [
        range(3),
        range(3, 259),
        range(131, 240),
        (259, 264, 28705, 35),
        range(32_000),
    ]
    id_sequences = [
        [rng.choice(rng.choice(id_pools)) for _ in range(rng.randrange(9))]
        for _ in range(3_000)
    ]
    rows_by_id = collect_by_id(
        pieces.decode(
            table(spark, enumerate(id_sequences), "doc_id int, ids array<int>"), MODEL
        )
    )
    assert [rows_by_id[doc_id].decoded for doc_id in range(len(id_sequences))] == list(
        map(REFERENCE_TOKENIZER.decode, id_sequences)
    )


def test_decodes_null_and_out_of_range_ids(spark):
    df = table(
        spark,
        [(0, None), (1, [None]), (2, [-5, 2**40])],
        "doc_id int, ids array<bigint>",
    )
    rows_by_id = collect_by_id(pieces.decode(df, MODEL))
    assert [rows_by_id[doc_id].decoded for doc_id in range(3)] == [
        "",
        REFERENCE_TOKENIZER.decode([0]),
        REFERENCE_TOKENIZER.decode([0, 0]),
    ]


def test_round_trip_handles_edge_cases_and_preserves_columns(spark):
    docs = with_conflicting_columns(make_numbered_documents(spark, EDGE_CASE_TEXTS))
    rows = pieces.decode(pieces.encode(docs.union(docs), MODEL), MODEL).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        assert (
            row.ids == expected_ids(row.text)
            and row.decoded == REFERENCE_TOKENIZER.decode(row.ids)
            and row["row"] == "mine"
        )
    assert pieces.round_trip(docs.limit(0), MODEL).collect() == []


def test_query_digests_match_sentencepiece(spark, larger_folder):
    rows_by_id = collect_by_id(queries.tokenize_documents(spark, larger_folder))
    for doc in read_stored_rows(larger_folder, "documents"):
        ids = expected_ids(doc["text"])
        payloads = (
            np.array(ids, "<u4").tobytes(),
            REFERENCE_TOKENIZER.decode(ids).encode(),
        )
        assert rows_by_id[doc["doc_id"]][1:] == (
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )


def test_rejects_model_with_input_normalisation(tmp_path):
    # Deliberately corrupt the model: append a second normaliser message that enables whitespace collapsing.
    (tmp_path / "other.model").write_bytes(
        MODEL_PATH.read_bytes() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(ValueError, match="no normalisation"):
        PieceModel.load("other.model", str(tmp_path))
