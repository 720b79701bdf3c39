"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram is encoded by binding: each letter vector is rotated by
its position, and the three are multiplied elementwise. A text's profile is the bundle (sum) of its trigram vectors,
and the predicted language is the one whose profile (prototype) has the highest cosine similarity to it. Trigrams are
weighted by the square root of their count, so that a few very frequent ones don't dominate.
"""

import hashlib
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, struct

from cdrwatch.llm.batches import objects, slices_by_size, make_text_udf, text_sizes
from cdrwatch.llm.columns import column, sanitize_text, with_struct_fields
from cdrwatch.schema import DEFAULT_SEED
from cdrwatch.sources.scratch import collect_bounded

UNDETERMINED = "und"
GRAM_LETTERS, LETTER_BITS = 3, 21
SPACE = ord(" ")
MAX_LANGUAGES = 1_000
# Weights are scaled by this factor and rounded to integers, so that sums are exact in any order.
WEIGHT_STEPS = 4
GRAMS_PER_BATCH = 1_024
TEXTS_PER_BATCH = 128
PROFILE_BYTES = 2**18


def _normalize_code_point(code_point: int) -> int:
    character = chr(code_point)
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SPACE
    )


def _extract_trigrams(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigrams of `texts`, each packed into an integer, and the index of each trigram's text.

    Letters are lowercased, each text is padded with spaces, and runs of non-letters collapse to a single space.
    """
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), np.uint32
    )
    distinct_codes = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(distinct_codes[-1] + 1, np.int64)
    lookup[distinct_codes] = [
        _normalize_code_point(code_point) for code_point in distinct_codes.tolist()
    ]
    letters = lookup[code_points]
    lengths = np.array([len(text) + 2 for text in texts])
    keep_mask = (letters != SPACE) | (np.roll(letters, 1) != SPACE)
    keep_mask[np.cumsum(lengths) - lengths] = True
    letters = letters[keep_mask]
    text_ids = np.arange(len(texts), dtype=np.int32).repeat(lengths)[keep_mask]
    same_text = text_ids[:-2] == text_ids[2:]
    return (
        letters[:-2] << 2 * LETTER_BITS | letters[1:-1] << LETTER_BITS | letters[2:]
    )[same_text], text_ids[2:][same_text]


def _build_count_matrix(
    trigrams: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams and a matrix of their counts with one row per text."""
    encoded = pa.array(trigrams).dictionary_encode()
    n_trigrams = len(encoded.dictionary)
    counts = np.bincount(
        text_ids.astype(np.int64) * n_trigrams + encoded.indices.to_numpy(),
        minlength=n_texts * n_trigrams,
    )
    return encoded.dictionary.to_numpy(), counts.reshape(n_texts, n_trigrams)


@dataclass(frozen=True)
class HypervectorSpace:
    """Letter hypervectors derived deterministically from the seed. A set bit encodes -1, so binding is XOR."""

    dimensions: int = 2_048
    seed: int = DEFAULT_SEED

    def _bind(self, trigrams: np.ndarray) -> np.ndarray:
        shifts = LETTER_BITS * np.arange(GRAM_LETTERS)
        letters, inverse = np.unique(
            trigrams >> shifts[:, None] & (2**LETTER_BITS - 1), return_inverse=True
        )
        digests = (
            hashlib.shake_128(f"{self.seed}:{letter}".encode()).digest(
                self.dimensions // 8
            )
            for letter in letters
        )
        vectors = np.frombuffer(b"".join(digests), np.uint8).reshape(
            len(letters), self.dimensions // 8
        )
        return np.bitwise_xor.reduce(
            [
                np.roll(vectors, pos, axis=1)[indices]
                for pos, indices in enumerate(inverse)
            ]
        )

    def bundle(
        self, trigrams: np.ndarray, counts: np.ndarray, dtype: type = np.float32
    ) -> np.ndarray:
        """Compute one profile vector per row of trigram counts."""
        weights = np.rint(WEIGHT_STEPS * np.sqrt(counts, dtype=dtype))
        trigram_vectors = self._bind(trigrams)
        negative_sums = np.zeros((len(counts), self.dimensions))
        for start in range(0, len(trigrams), GRAMS_PER_BATCH):
            chunk = slice(start, start + GRAMS_PER_BATCH)
            negative_sums += weights[:, chunk] @ np.unpackbits(
                trigram_vectors[chunk], axis=1
            ).astype(dtype)
        return weights.sum(axis=1, keepdims=True, dtype=float) - 2 * negative_sums


def _trigram_counts(labelled_df: DataFrame) -> DataFrame:
    """Aggregate `lang, text` rows into `lang, gram, n` counts, pre-aggregating so that texts aren't shuffled."""

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices_by_size(text_sizes(batch["text"]), 4 * PROFILE_BYTES):
                labels = batch["lang"][chunk].dictionary_encode()
                trigrams, text_ids = _extract_trigrams(objects(batch["text"][chunk]))
                encoded = pa.array(trigrams).dictionary_encode()
                shape = len(labels.dictionary), len(encoded.dictionary)
                pair_ids = np.ravel_multi_index(
                    (labels.indices.to_numpy()[text_ids], encoded.indices.to_numpy()),
                    shape,
                )
                distinct_pair_ids, counts = pa.array(pair_ids).value_counts().flatten()
                lang_ids, trigram_ids = np.unravel_index(
                    distinct_pair_ids.to_numpy(), shape
                )
                keys = {
                    "lang": labels.dictionary.take(lang_ids),
                    "gram": encoded.dictionary.take(trigram_ids),
                }
                yield pa.record_batch({**keys, "n": counts})

    partial_counts_df = labelled_df.mapInArrow(
        count_trigrams, "lang string, gram bigint, n bigint"
    )
    return partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one unit-norm prototype per language, sorted by language name."""

    languages: list[str]
    prototypes: np.ndarray
    space: HypervectorSpace

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        space: HypervectorSpace = HypervectorSpace(),
        text: str = "text",
        lang: str = "lang",
    ) -> "LanguageModel":
        """Fit one prototype per language from the full text of its documents.

        Nulls and texts without letters are ignored, and duplicate rows are counted. Raises an error if there are
        more than `MAX_LANGUAGES` languages.
        """

        def compute_partial_profiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for language in batch["lang"].unique():
                    lang_batch = batch.filter(pc.equal(batch["lang"], language))
                    (profile,) = space.bundle(
                        lang_batch["gram"].to_numpy(),
                        lang_batch["n"].to_numpy()[None],
                        float,
                    )
                    keys = {
                        "lang": pa.repeat(language, len(profile)),
                        "place": np.arange(len(profile)),
                    }
                    yield pa.record_batch({**keys, "value": profile.astype(np.int64)})

        labelled_df = docs.select(
            column(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
        ).dropna()
        partials_df = _trigram_counts(labelled_df).mapInArrow(
            compute_partial_profiles, "lang string, place bigint, value bigint"
        )
        sums_df = partials_df.groupBy("lang", "place").agg(
            F.sum("value").alias("value")
        )
        profiles_df = sums_df.groupBy("lang").agg(
            sort_array(collect_list(struct("place", "value")))["value"]
        )
        profiles = sorted(collect_bounded(profiles_df, MAX_LANGUAGES, "languages"))
        prototypes = np.array([row[1] for row in profiles], float).reshape(
            len(profiles), space.dimensions
        )
        return cls(
            [row[0] for row in profiles],
            prototypes / np.linalg.norm(prototypes, axis=1, keepdims=True),
            space,
        )

    def _identify(self, texts: pa.Array) -> list[dict]:
        predictions = []
        for start in range(0, len(texts), TEXTS_PER_BATCH):
            batch = objects(texts[start : start + TEXTS_PER_BATCH])
            profiles = self.space.bundle(
                *_build_count_matrix(*_extract_trigrams(batch), len(batch))
            )
            similarities = (
                profiles
                @ self.prototypes.T
                / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1)
            )
            for text, scores in zip(batch, similarities.round(9)):
                if self.languages and any(map(str.isalpha, text)):
                    predictions.append(
                        {
                            "lang_pred": self.languages[scores.argmax()],
                            "score": min(max(scores.max(), 0.0), 1.0),
                        }
                    )
                else:
                    predictions.append({"lang_pred": UNDETERMINED, "score": 0.0})
        return predictions

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add `lang_pred` and `score` (cosine similarity clipped to [0, 1]) columns without a shuffle.

        Predictions depend only on the full text, so duplicate rows get the same result. Null texts and texts without
        letters get `und` with score 0, as do all texts if the model has no languages. Ties are broken by language name.
        """
        identify_udf = make_text_udf(
            lambda: self._identify, "lang_pred string, score double", PROFILE_BYTES
        )
        return with_struct_fields(docs, identify_udf(sanitize_text(text)))
