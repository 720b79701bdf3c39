"""Tests that license scanning matches templates regardless of formatting and reports their coverage."""

import random
import time

import pytest

from cdrwatch.llm import licenses, queries
from cdrwatch.llm.license_templates import (
    APACHE_HEADER,
    BSD_TWO_CLAUSES,
    GNU_HEADER,
    MIT,
    standard_templates,
)
from tests.llm.helpers import (
    collect_by_id,
    make_numbered_documents,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)

INDEX = licenses.TemplateIndex(standard_templates(), 0.5)


def scan(text: str) -> list[tuple]:
    return [
        (m["license"], text[m["start"] : m["end"]], m["coverage"])
        for m in INDEX.scan(text.encode())
    ]


def test_each_template_is_uniquely_identified_at_any_offset():
    for license_id, texts in standard_templates().items():
        for i, text in enumerate(texts):
            reformatted = text.upper().replace(" ", "\n * ")
            assert scan(
                f"{generate_text(i, i * 7)} é😀 {reformatted} {generate_text(99)}"
            ) == [(license_id, reformatted.rstrip("./"), 1.0)]


def test_common_substring_always_yields_common_fingerprint():
    rng = random.Random(0)
    for _ in range(500):
        shared, *padding = (
            bytes(rng.choices(b"abc", k=licenses.MIN_MATCH_CHARS)) for _ in range(5)
        )
        first, second = (
            set(licenses.winnow(shared.join(padding[k : k + 2]))[0]) for k in (0, 2)
        )
        assert first & second & set(licenses.winnow(shared)[0])


def test_coverage_is_fraction_of_template_words_matched():
    words = licenses.WORD.findall(MIT)
    edited = [
        ("changed" if i % 20 == 10 else word) + " added" * (i % 25 == 5)
        for i, word in enumerate(words)
    ]
    assert scan(" ".join(edited)) == [
        ("MIT", " ".join(edited), pytest.approx(1 - 8 / len(words)))
    ]
    assert scan(" ".join(words[:100]))[0][2] == pytest.approx(100 / len(words))
    assert scan(" ".join(words[:40])) == [] == scan(" ".join(sorted(words)))


def test_notice_requires_full_match_and_each_occurrence_is_reported():
    assert (
        scan("Some rights reserved. The Apache License, Version 1.1, and a MIT degree.")
        == []
    )
    assert len(scan("All rights reserved. " * 50)) == 50
    assert [match[0] for match in scan(f"{BSD_TWO_CLAUSES} or {MIT}")] == [
        "BSD-2-Clause",
        "MIT",
    ]


@pytest.mark.parametrize(
    "license_id", ["MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause"]
)
@pytest.mark.parametrize("words_between", [0, 6, 90])
def test_reports_each_consecutive_copy(license_id, words_between):
    text = standard_templates()[license_id][0]
    notices = "".join(
        f"{generate_text(seed, words_between)}\n{text}\n" for seed in range(10)
    )
    assert scan(notices) == [(license_id, text.rstrip("."), 1.0)] * 10


@pytest.mark.parametrize("text", [MIT, APACHE_HEADER], ids=["MIT", "Apache-2.0"])
def test_reports_partial_copies_between_full_copies(text):
    words = licenses.WORD.findall(text)
    partial_length = len(words) * 3 // 5
    copies = [words, words[-partial_length:], words, words[:partial_length], words]
    matches = scan(" | ".join(map(" ".join, copies)))
    assert [match[1:] for match in matches] == [
        (" ".join(copy), len(copy) / len(words)) for copy in copies
    ]


@pytest.mark.parametrize(
    "license_id, opening_ends, ends",
    [
        ("ISC", "AND FITNESS", "PERFORMANCE OF THIS SOFTWARE"),
        ("BSD-2-Clause", "with the distribution", "POSSIBILITY OF SUCH DAMAGE"),
        ("BSD-3-Clause", "written permission", "POSSIBILITY OF SUCH DAMAGE"),
        ("Unlicense", "by any means", "unlicense.org"),
    ],
)
def test_short_licenses_match_in_full_and_prefixes_get_partial_coverage(
    license_id, opening_ends, ends
):
    full_text = standard_templates()[license_id][0].rstrip("./")
    prefix, suffix = full_text.split(f"{opening_ends}.")
    prefix += opening_ends
    assert full_text.endswith(ends) and scan(
        f"{generate_text(1)} {full_text} {generate_text(2)}"
    ) == [(license_id, full_text, 1.0)]
    coverage = len(licenses.WORD.findall(prefix)) / len(
        licenses.WORD.findall(full_text)
    )
    assert (
        scan(f"{prefix} {generate_text(2)} " * 10)
        == [(license_id, prefix, coverage)] * 10
        and coverage < 0.6
    )
    assert license_id not in [match[0] for match in scan(suffix)]


def apply_random_edits(words: list[str], rng: random.Random) -> list[str]:
    return [
        new_word
        for word in words
        for new_word in rng.choices(
            [[word], [], ["changed"], [word, "added"]], [30, 1, 1, 1]
        )[0]
    ]


def reference_local_alignment(
    template: list[str], words: list[str]
) -> tuple[int, int, int]:
    """Return the match count and the first and last matched word indices of an unbanded Smith-Waterman alignment."""
    scores = [[0] * (len(words) + 1) for _ in range(len(template) + 1)]

    def get_candidate_steps(i, j):
        diagonal = scores[i - 1][j - 1] + (2 if template[i - 1] == words[j - 1] else -1)
        return [
            (diagonal, i - 1, j - 1),
            (scores[i - 1][j] - 1, i - 1, j),
            (scores[i][j - 1] - 1, i, j - 1),
        ]

    cells = [
        (i, j) for i in range(1, len(template) + 1) for j in range(1, len(words) + 1)
    ]
    for i, j in cells:
        scores[i][j] = max(0, max(get_candidate_steps(i, j))[0])
    (i, j), matched_indices = max(cells, key=lambda cell: scores[cell[0]][cell[1]]), []
    while scores[i][j]:
        matched_indices += [j - 1] * (template[i - 1] == words[j - 1])
        _, i, j = max(get_candidate_steps(i, j), key=lambda step: step[0])
    return len(matched_indices), matched_indices[-1], matched_indices[0]


@pytest.mark.parametrize("seed", range(15))
def test_spans_and_coverage_match_unbanded_alignment(seed):
    template = licenses.WORD.findall(MIT.lower())
    words = [
        *generate_text(seed, 30).split(),
        *apply_random_edits(template, random.Random(seed)),
        *generate_text(-seed, 30).split(),
    ]
    n_matched, first, last = reference_local_alignment(template, words)
    assert scan(" ".join(words)) == [
        ("MIT", " ".join(words[first : last + 1]), n_matched / len(template))
    ]


def test_many_edited_copies_take_linear_time():
    rng, start = random.Random(0), time.process_time()
    matches = scan(
        "\n".join(" ".join(apply_random_edits(MIT.split(), rng)) for _ in range(400))
    )
    assert [match[0] for match in matches] == [
        "MIT"
    ] * 400 and time.process_time() - start < 10


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991", ["LGPL-2.0"]),
        ("Creative Commons Attribution-Share Alike 3.0", ["CC-BY-SA-3.0"]),
        (
            GNU_HEADER.format(name="GNU General Public License", version="1").replace(
                " of the License", ""
            ),
            ["GPL-1.0"],
        ),
        (
            APACHE_HEADER.replace("2.0", "1.1")
            .replace("Apache", "Mozilla Public")
            .replace("apache", "x"),
            ["MPL-1.1"],
        ),
        (
            "SPDX-License-Identifier: MIT-0.\nSPDX-License-Identifier: GPL-2.0-or-later */",
            ["MIT-0", "GPL-2.0"],
        ),
        # These licenses are fictitious.
        (GNU_HEADER.format(name="GNU Greater General Public License", version="2"), []),
        (GNU_HEADER.format(name="GNU General Public License", version="7"), []),
        ("the MIT Media License, or bathe MIT Licensees", []),
    ],
)
def test_similar_licenses_are_not_misidentified(text, names):
    assert [match[0] for match in scan(text)] == names


def test_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        make_numbered_documents(
            spark, [None, "", "日本語", f"{generate_text(1, 300_000)} {MIT}"]
        )
    )
    rows = (
        licenses.scan_licenses(docs_df.union(docs_df).selectExpr("*", "1 AS matches"))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licenses for row in rows] == [[]] * 6 + [["MIT"]] * 2 and rows[
        0
    ].words == "mine"
    assert licenses.scan_licenses(docs_df.limit(0)).collect() == []


def test_query_matches_substring_search(spark, larger_folder):
    marker_by_license = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "General Public",
        "LicenseRef-All-Rights-Reserved": "rights reserved",
        "MIT": "MIT License",
    }
    results = collect_by_id(queries.scan_licenses(spark, larger_folder))
    for doc in read_stored_rows(larger_folder, "documents"):
        assert results[doc["doc_id"]].licenses == [
            name for name, marker in marker_by_license.items() if marker in doc["text"]
        ]
