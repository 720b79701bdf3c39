"""Tests for language profiles: algebraic properties, parity with a per-trigram reference, held-out accuracy and edge cases."""

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pytest
import regex

from cdrwatch.llm import language, queries
from cdrwatch.llm.language import LanguageModel, HypervectorSpace
from tests.llm.helpers import (
    collect_by_id,
    make_numbered_documents,
    read_stored_rows,
    table,
    with_conflicting_columns,
)

TRAINING_SAMPLES = [
    (
        "en",
        "the quick brown fox jumps over the lazy dog and then runs through the woods",
    ),
    (
        "de",
        "der schnelle braune Fuchs springt über den faulen Hund und läuft durch den Wald",
    ),
    ("ru", "быстрая бурая лиса прыгает через ленивую собаку и бежит через лес"),
    (None, "zzz zzz zzz"),
    ("xx", None),
    ("yy", "123"),
]


def compute_profiles(*texts: str) -> np.ndarray:
    trigrams, text_indices = language._extract_trigrams(np.array(texts, object))
    return HypervectorSpace().bundle(
        *language._build_count_matrix(trigrams, text_indices, len(texts))
    )


def plain_trigrams(text: str | None) -> Counter:
    padded = " ".join(["", *regex.findall(r"[\p{L}\p{M}]+", (text or "").lower()), ""])
    return Counter(zip(padded, padded[1:], padded[2:]))


def reference_profile(
    trigrams: Counter, space: HypervectorSpace = HypervectorSpace()
) -> np.ndarray:
    """Return the L2-normalized weighted sum of trigram vectors, each a product of rotated bipolar (+1/-1) vectors."""

    def encode_char(char: str) -> np.ndarray:
        digest = hashlib.shake_128(f"{space.seed}:{ord(char)}".encode()).digest(
            space.dimensions // 8
        )
        return 1 - 2.0 * np.unpackbits(np.frombuffer(digest, np.uint8))

    total = np.zeros(space.dimensions)
    for (first, second, third), count in trigrams.items():
        trigram_vector = (
            np.roll(encode_char(first), 16)
            * np.roll(encode_char(second), 8)
            * encode_char(third)
        )
        total += round(language.WEIGHT_STEPS * math.sqrt(count)) * trigram_vector
    return total / np.linalg.norm(total)


def test_prototypes_and_predictions_match_per_trigram_reference(spark):
    samples = [
        *TRAINING_SAMPLES,
        TRAINING_SAMPLES[0],
        ("en", ""),
        ("de", "über den Wald " * 100_000 + "zum Schluss"),
    ]
    model = LanguageModel.fit(table(spark, samples, "lang string, text string"))
    texts_by_lang = {
        name: [text for lang, text in samples if lang == name]
        for name in ("de", "en", "ru")
    }
    prototypes = np.array(
        [
            reference_profile(sum(map(plain_trigrams, texts), Counter()))
            for texts in texts_by_lang.values()
        ]
    )
    assert model.languages == list(texts_by_lang) and np.allclose(
        model.prototypes, prototypes, rtol=0, atol=1e-12
    )

    texts = [
        "The lazy fox",
        "The lazy fox",
        "läuft, 42 mal: ÜBER",
        "лес и the Wald",
        "x",
        "woods " * 60_000 + "лиса",
    ]
    predictions = collect_by_id(model.predict(make_numbered_documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        cosines = prototypes @ reference_profile(plain_trigrams(text))
        assert predictions[doc_id].lang_pred == model.languages[cosines.argmax()]
        assert predictions[doc_id].score == pytest.approx(
            max(cosines.max(), 0), abs=1e-8
        )


def test_trigrams_are_nearly_orthogonal_and_profiles_are_additive():
    profile_a, profile_b, combined, reformatted = compute_profiles(
        "a", "b", "ab ba", "  AB,1 BA!"
    )
    assert (
        set(np.abs(profile_a)) == {language.WEIGHT_STEPS}
        and abs(np.corrcoef(profile_a, profile_b)[0, 1]) < 0.1
    )
    profile_ab, profile_ba = compute_profiles("ab", "ba")
    assert (
        abs(np.corrcoef(profile_ab, profile_ba)[0, 1]) < 0.1
        and (combined == reformatted).all()
    )
    assert set(np.abs(combined - profile_ab - profile_ba)) == {language.WEIGHT_STEPS}


def test_edge_case_rows(spark):
    model = LanguageModel.fit(
        with_conflicting_columns(
            table(spark, TRAINING_SAMPLES * 2, "lang string, text string")
        )
    )
    assert model.languages == ["de", "en", "ru"]
    texts = [
        "The lazy fox",
        "DER HUND LÄUFT",
        "лиса бежит",
        "through the woods " * 100_000,
    ]
    texts += [None, "", "12 #\u0301", "語"]
    predictions = collect_by_id(
        model.predict(with_conflicting_columns(make_numbered_documents(spark, texts)))
    )
    assert [predictions[doc_id].lang_pred for doc_id in range(7)] == [
        "en",
        "de",
        "ru",
        "en",
        "und",
        "und",
        "und",
    ]
    assert (
        predictions[7].lang_pred in model.languages
        and predictions[4].score == 0
        and predictions[0].result == "mine"
    )
    assert (
        all(0 <= row.score <= 1 for row in predictions.values())
        and model.predict(make_numbered_documents(spark, [])).collect() == []
    )


def test_ties_break_alphabetically_and_empty_training_set_predicts_undetermined(spark):
    tied_model = LanguageModel.fit(
        table(spark, [("b", "same"), ("a", "same")], "lang string, text string")
    )
    assert tied_model.predict(make_numbered_documents(spark, ["same"])).first()[
        -2:
    ] == ("a", 1.0)
    assert (
        LanguageModel.fit(make_numbered_documents(spark, []))
        .predict(make_numbered_documents(spark, ["word"]))
        .first()
        .lang_pred
        == "und"
    )


def test_query_is_accurate_on_held_out_documents(spark, largest_folder):
    predictions = collect_by_id(queries.identify_languages(spark, largest_folder))
    docs = read_stored_rows(largest_folder, "documents")
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    is_correct = [
        predictions[doc["doc_id"]].lang_pred == doc["lang"]
        for doc in docs
        if predictions[doc["doc_id"]].held_out
    ]
    assert np.mean(is_correct) > 0.98
