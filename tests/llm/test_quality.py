"""Tests for quality signals (checked against brute-force and SQL references) and host verdicts."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from cdrwatch.llm import quality, queries, queries_sql
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    collect_by_id,
    documents,
    make_numbered_documents,
    generate_text,
    run_sql,
    split_words,
    table,
    with_conflicting_columns,
)


def brute_force_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_brute_force_on_edge_case_texts(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n\n \n",
        "a " * 7,
        "a " * 8,
        "a " * 9,
        "😀\u00a0é <#>\x0b\x1f",
        "x\nx\nx \n\nx\r\nx",
    ]
    texts += [
        f"{generate_text(1, 30)}\n{generate_text(2)}\t{generate_text(1, 30)}",
        generate_text(3, 100_000) + " " + generate_text(3, 9),
        "no " * 50_000,
    ]
    texts += [
        "".join(rng.choices(["a ", "b\n", "a\t"], k=rng.randrange(60)))
        for _ in range(200)
    ]
    for row in quality.check_documents(
        with_conflicting_columns(make_numbered_documents(spark, texts))
    ).collect():
        assert tuple(row[name] for name in quality.SIGNALS) == brute_force_signals(
            row.text
        )
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.words == "mine"


def test_query_matches_sql(spark, larger_folder):
    expected = run_sql(queries_sql.QUALITY_SIGNALS, larger_folder)
    verdicts_df = queries.judge_quality(spark, larger_folder)
    assert_same_rows(verdicts_df.select(*expected.column_names), expected)
    assert verdicts_df.filter("kept AND base_failed").isEmpty()


def test_query_drops_only_documents_labelled_low_quality(spark, largest_folder):
    labels_df = queries.read_table(spark, largest_folder, "labels")
    verdicts_df = (
        queries.judge_quality(spark, largest_folder)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    retention_by_label = dict(
        verdicts_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_by_label[0] < 0.05 and retention_by_label[1] > 0.998


def test_trusting_or_rejecting_host_requires_sufficient_evidence(spark):
    spam = " ".join(f"{word}$$$" for word in split_words(generate_text(0)))
    host_counts = {f"site{i}": (40, 2 + i % 5) for i in range(20)} | {
        "farm": (300, 270),
        "tiny": (3, 2),
        None: (90, 89),
    }
    host_counts |= {"journal": (400, 2), "new": (5, 0)}
    rows = [
        (host, spam if i < n_spam else generate_text(i))
        for host, (n_docs, n_spam) in host_counts.items()
        for i in range(n_docs)
    ]
    docs = documents(
        spark, ((doc_id, text, host) for doc_id, (host, text) in enumerate(rows))
    )
    verdict_rows = quality.apply_host_verdicts(quality.check_documents(docs)).collect()
    conclusive_verdicts = {
        (row.source, row.host_verdict)
        for row in verdict_rows
        if row.host_verdict != quality.WATCHED
    }
    assert conclusive_verdicts == {
        ("farm", quality.REJECTED),
        ("journal", quality.TRUSTED),
    }
    assert all(
        row.kept
        == (row.source == "journal" or (row.source != "farm" and row.text != spam))
        for row in verdict_rows
    )
    failure_rates = {row.source: row.host_failure_rate for row in verdict_rows}
    assert (
        failure_rates[None] is None
        and 0.15 < failure_rates["tiny"] < 0.6
        and failure_rates["farm"] == pytest.approx(0.9, abs=0.02)
    )


def test_extracts_domain_from_url(spark):
    expected_domains = {
        "https://jo:x@A.b.Example.COM.:8080/a.b?c=d.e": "example.com",
        "http://shop.example.co.uk#a.b": "example.co.uk",
        "http://192.0.2.7/a": "192.0.2.7",
        "http://[::ffff:192.0.2.7]:80": "[::ffff:192.0.2.7]",
        "http://intranet": "intranet",
        "file:///a.b": None,
        "Books.a.b": "Books.a.b",
        None: None,
    }
    urls_df = table(spark, zip(expected_domains), "url string")
    assert (
        dict(urls_df.select("url", quality.extract_domain(col("url"))).collect())
        == expected_domains
    )


def test_rejects_content_farm_spread_across_subdomains(spark):
    rows = [
        (doc_id, generate_text(doc_id), f"https://site{doc_id % 10}.example/{doc_id}")
        for doc_id in range(300)
    ]
    rows += [
        (
            doc_id,
            "buy now" if doc_id % 10 else generate_text(doc_id),
            f"http://n{doc_id}.farm.example/",
        )
        for doc_id in range(300, 500)
    ]
    assert set(collect_by_id(quality.filter_by_quality(documents(spark, rows)))) == set(
        range(300)
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(5, 200, 4_000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts_df = table(
        spark,
        zip(doc_counts.tolist(), failure_counts.tolist()),
        "n_docs bigint, n_failed bigint",
    )
    assert quality.fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.15)


def test_filter_leaves_passing_rows_unchanged(spark):
    rows = [
        (1, generate_text(1), "a"),
        (1, generate_text(1), "a"),
        (None, generate_text(2), None),
        (3, None, "a"),
        (4, "too short", "b"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    filtered_df = quality.filter_by_quality(docs)
    assert (
        filtered_df.columns == docs.columns
        and filtered_df.count() == 3
        and collect_by_id(filtered_df)[None].kept == "mine"
    )
    assert quality.filter_by_quality(docs.limit(0)).collect() == []
