"""Detect licenses and license notices in documents.

Templates and texts are normalized to lowercase ASCII letters and digits, so comment markers, line breaks and case are
ignored. Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum hash in each window of character n-grams,
which guarantees a shared fingerprint for every common substring of `MIN_MATCH_CHARS` characters. A text's fingerprints
are looked up in an inverted index, and collinear hits are chained into one candidate per occurrence of a template.
Only candidates are verified, by word-level banded alignment along their chain. Short notices must match exactly.
"""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort

from cdrwatch.llm.batches import objects, make_text_udf
from cdrwatch.llm.columns import sanitize_text
from cdrwatch.llm.license_templates import OPENINGS, KEY_PHRASES, standard_templates

GRAM_CHARS, WINDOW_GRAMS = 8, 4
MIN_MATCH_CHARS = GRAM_CHARS + WINDOW_GRAMS - 1
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
FILTER_SLOTS = 2**20
WORD = re.compile("[0-9A-Za-z]+")
IGNORED_BYTES = bytes(
    set(range(256)) - set((string.ascii_letters + string.digits).encode())
)

MAX_DIAGONAL_GAP_CHARS = 100
BAND_WORDS = 8
MATCH, MISMATCH, GAP = 2, -1, -1
# Templates of up to this many words must match exactly, since a single word can distinguish two licenses.
NOTICE_WORDS = 20
# Replaces words already consumed by a higher-ranked match.
MASK_TOKEN = "#"
# Captures the full SPDX identifier, even when a known one is a prefix of it. `-only` and `-or-later` are stripped
# because they refer to the same license text.
SPDX_TAG = re.compile(
    r"(?i)SPDX\W+License\W+Identifier\W+([0-9a-z.-]*?)(?:-only|-or-later)?[.-]*(?![0-9a-z.-])"
)
MATCHES_SCHEMA = "array<struct<license: string, start: int, end: int, matched_words: int, coverage: double>>"


class Alignment(NamedTuple):
    score: int
    matched_words: int
    opening_words: int
    first_word: int
    last_word: int


def winnow(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's fingerprints and their positions in the normalized text. Ties keep the leftmost n-gram."""
    normalized = text.translate(None, IGNORED_BYTES).lower()
    if len(normalized) < MIN_MATCH_CHARS:
        return np.empty(0, np.uint64), np.empty(0, int)
    hashes = (
        np.ndarray(len(normalized) - GRAM_CHARS + 1, "<u8", normalized, strides=(1,))
        * HASH_MULTIPLIER
    )
    shifted = [
        hashes[offset : len(hashes) - WINDOW_GRAMS + 1 + offset]
        for offset in range(WINDOW_GRAMS)
    ]
    min_hashes = np.minimum.reduce(shifted)
    selected = np.zeros(len(hashes), bool)
    pending = True
    for offset, window_hashes in enumerate(shifted):
        is_first_min = pending & (window_hashes == min_hashes)
        selected[offset : offset + len(is_first_min)] |= is_first_min
        pending &= ~is_first_min
    positions = np.flatnonzero(selected)
    return hashes[positions], positions


def align(
    template_words: Sequence[str],
    n_opening_words: int,
    words: Sequence[str],
    bands: Iterable[range],
) -> Alignment:
    """Return the best banded local alignment (Smith-Waterman), keeping the first on ties.

    Each template word is compared only with the words in its band. Matches within the template's first
    `n_opening_words` words are also counted separately.
    """
    best = empty = (0, 0, 0, 0, 0)
    prev_row = {}
    for i, (template_word, band) in enumerate(zip(template_words, bands)):
        row, left = {}, empty
        for j in band:
            diag = prev_row.get(j - 1, empty)
            up = prev_row.get(j, empty)
            if words[j] == template_word:
                score, n_matched, n_opening_matched, first, _ = diag
                left = (
                    score + MATCH,
                    n_matched + 1,
                    n_opening_matched + (i < n_opening_words),
                    first if score else j,
                    j,
                )
                best = left if left[0] > best[0] else best
            else:
                predecessor = up if up[0] >= left[0] else left
                score, predecessor = max(
                    (diag[0] + MISMATCH, diag), (predecessor[0] + GAP, predecessor)
                )
                left = (score, *predecessor[1:]) if score > 0 else empty
            row[j] = left
        prev_row = row
    return Alignment(*best)


def chain_hits(
    hits: Iterable[tuple[int, int]], max_drift: int
) -> list[list[tuple[int, int]]]:
    """Group `(diagonal, template position)` hits, given in text order, into chains of increasing template position.

    Each hit extends the chain with the nearest diagonal within `max_drift`, or starts a new chain if there is none.
    """
    chains, chain_by_diagonal = [], {}
    drifts = sorted(range(-max_drift, max_drift + 1), key=abs)
    for diagonal, template_pos in hits:
        for drift in drifts:
            if (chain := chain_by_diagonal.get(diagonal + drift)) and chain[-1][
                1
            ] < template_pos:
                del chain_by_diagonal[diagonal + drift]
                break
        else:
            chains.append(chain := [])
        chain.append((diagonal, template_pos))
        chain_by_diagonal[diagonal] = chain
    return chains


class Template:
    def __init__(self, license_id: str, text: str):
        self.license_id = license_id
        self.words = [word.lower() for word in WORD.findall(text)]
        self.word_ends = np.cumsum([len(word) for word in self.words])
        self.is_notice = len(self.words) <= NOTICE_WORDS
        self.telltale = re.compile(KEY_PHRASES.get(text, ""), re.IGNORECASE)
        hashes, positions = winnow(text.encode())
        if not len(hashes):
            raise ValueError(
                f"A template of {license_id} has fewer than {MIN_MATCH_CHARS} letters and digits"
            )
        # Keep only the rarest fingerprints: one that repeats within the template gives an ambiguous position.
        counts = Counter(hashes.tolist())
        is_rarest = np.array(
            [counts[fingerprint] for fingerprint in hashes.tolist()]
        ) == min(counts.values())
        self.hashes = hashes[is_rarest]
        self.places = positions[is_rarest]
        self.opening_words = len(WORD.findall(OPENINGS.get(text, text)))
        self.opening_end = int(self.word_ends[self.opening_words - 1])
        self.opening_hashes = np.count_nonzero(self.places < self.opening_end)


class TemplateIndex:
    """An inverted index from fingerprints to templates. Its size depends only on the templates."""

    def __init__(self, templates: Mapping[str, Sequence[str]], min_coverage: float):
        self.templates = [
            Template(license_id, text)
            for license_id, texts in templates.items()
            for text in texts
        ]
        self.min_coverage = min_coverage
        self.postings = defaultdict(list)
        self.may_be_listed = np.zeros(FILTER_SLOTS, bool)
        for template_idx, template in enumerate(self.templates):
            self.may_be_listed[self._slots(template.hashes)] = True
            for fingerprint, template_pos in zip(
                template.hashes.tolist(), template.places.tolist()
            ):
                self.postings[fingerprint].append((template_idx, template_pos))

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)).view(np.int64) & (FILTER_SLOTS - 1)

    def _needed_coverage(self, template: Template) -> float:
        return 1.0 if template.is_notice else self.min_coverage

    def _votes(self, template: Template) -> float:
        return template.opening_hashes * self._needed_coverage(template) / 2

    def _candidates(self, text: bytes) -> Iterator[tuple[Template, np.ndarray]]:
        """Yield `(template, chain)` for each chain of `(diagonal, template position)` hits that meets the threshold."""
        hashes, positions = winnow(text)
        passes_filter = self.may_be_listed[self._slots(hashes)]
        hits_by_template = defaultdict(list)
        for fingerprint, text_pos in zip(
            hashes[passes_filter].tolist(), positions[passes_filter].tolist()
        ):
            for template_idx, template_pos in self.postings.get(fingerprint, ()):
                hits_by_template[template_idx].append(
                    (text_pos - template_pos, template_pos)
                )
        for template_idx, hits in hits_by_template.items():
            template = self.templates[template_idx]
            if len(hits) >= (min_hits := self._votes(template)):
                for chain in chain_hits(
                    hits, 0 if template.is_notice else MAX_DIAGONAL_GAP_CHARS
                ):
                    if sum(pos < template.opening_end for _, pos in chain) >= min_hits:
                        yield template, np.array(chain)

    def _verify(
        self,
        template: Template,
        chain: np.ndarray,
        words: Sequence[str],
        word_ends: np.ndarray,
    ) -> Alignment | None:
        """Return the chain's alignment, or None if its coverage is too low or it lacks the template's key phrase."""
        n_words = len(template.words)
        if template.is_notice:
            first, last = word_ends.searchsorted(
                chain[0, 0] + [0, template.word_ends[-1] - 1], "right"
            ).tolist()
            is_exact_match = "".join(words[first : last + 1]) == "".join(template.words)
            return (
                Alignment(MATCH * n_words, n_words, n_words, first, last)
                if is_exact_match
                else None
            )

        anchors = template.word_ends.searchsorted(chain[:, 1], "right")
        offsets = word_ends.searchsorted(chain.sum(axis=1), "right") - anchors
        if (
            words[(first := int(offsets[0])) : first + n_words] == template.words
            and first >= 0
        ):
            return Alignment(
                MATCH * n_words,
                n_words,
                template.opening_words,
                first,
                first + n_words - 1,
            )
        projected = offsets.take(
            anchors.searchsorted(np.arange(n_words)) - [[1], [0]], mode="clip"
        ) + np.arange(n_words)
        band_bounds = np.clip(
            [
                projected.min(axis=0) - BAND_WORDS,
                projected.max(axis=0) + BAND_WORDS + 1,
            ],
            0,
            len(words),
        )
        alignment = align(
            template.words,
            template.opening_words,
            words,
            map(range, *band_bounds.tolist()),
        )
        meets_coverage = alignment.opening_words >= max(
            1, self.min_coverage * template.opening_words
        )
        span_text = " ".join(words[alignment.first_word : alignment.last_word + 1])
        return (
            alignment
            if meets_coverage and template.telltale.search(span_text)
            else None
        )

    def scan(self, text: bytes) -> list[dict]:
        """Return matches by start offset. On overlap, the lower-ranked match is realigned with the remaining words."""
        if not (candidates := list(self._candidates(text))):
            return []
        tokens = list(WORD.finditer(text.decode()))
        words = [token[0].lower() for token in tokens]
        word_ends = np.cumsum([len(word) for word in words])
        verified = [
            (
                alignment.matched_words - len(template.words) + alignment.score,
                alignment,
                template,
                chain,
            )
            for template, chain in candidates
            if (alignment := self._verify(template, chain, words, word_ends))
        ]

        verified.sort(key=lambda match: (-match[0], match[2].license_id, match[1]))
        matches = []
        for _, alignment, template, chain in verified:
            span_words = words[alignment.first_word : alignment.last_word + 1]
            if n_masked := span_words.count(MASK_TOKEN):
                alignment = 2 * n_masked < len(span_words) and self._verify(
                    template, chain, words, word_ends
                )
            if not alignment:
                continue
            words[alignment.first_word : alignment.last_word + 1] = [MASK_TOKEN] * (
                alignment.last_word + 1 - alignment.first_word
            )
            license_id = template.license_id
            start = tokens[alignment.first_word].start()
            end = tokens[alignment.last_word].end()
            if (tag := SPDX_TAG.match(tokens[0].string, start)) and tag.end(1) > end:
                license_id, end = tag[1], tag.end(1)
            metrics = {
                "matched_words": alignment.matched_words,
                "coverage": alignment.matched_words / len(template.words),
            }
            matches.append(
                {"license": license_id, "start": start, "end": end, **metrics}
            )
        return sorted(matches, key=lambda match: match["start"])


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    min_coverage: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Scan each full text and add its `matches` and their sorted, distinct `licenses`, without a shuffle.

    Each match has a license, zero-based `start` and `end` code point offsets, and the count and fraction (`coverage`)
    of template words matched. Long templates require `min_coverage`, and headers also require the license name and
    version. Short notices must match exactly after normalization. Ties are broken by license name. Null and empty
    texts have no matches, and duplicate rows are scanned independently.
    For BSD, ISC and Unlicense, `min_coverage` applies to the opening, but `coverage` is reported for the full template.
    """
    index = TemplateIndex(templates or standard_templates(), min_coverage)

    def scan_batch(texts: pa.Array) -> list[list[dict]]:
        return [index.scan(text_bytes) for text_bytes in objects(texts)]

    matches_df = docs.withColumn(
        "matches",
        make_text_udf(lambda: scan_batch, MATCHES_SCHEMA)(
            sanitize_text(text).cast("binary")
        ),
    )
    return matches_df.withColumn(
        "licenses", array_sort(array_distinct("matches.license"))
    )
