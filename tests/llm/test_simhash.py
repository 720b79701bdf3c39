"""Tests that SimHash groups match brute force across partition counts, distance thresholds and block sizes."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from cdrwatch.llm import queries, simhash
from cdrwatch.operators.components import connected_components
from tests.llm.helpers import (
    collect_by_id,
    documents,
    reference_connected_components,
    generate_text,
    split_words,
    read_stored_rows,
    table,
    with_conflicting_columns,
)


def brute_force_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_groups(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    pairs = itertools.combinations(fingerprints, 2)
    return reference_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ),
    )


def test_query_matches_brute_force(spark, larger_folder):
    fingerprints = {
        doc["doc_id"]: brute_force_fingerprint(doc["text"])
        for doc in read_stored_rows(larger_folder, "documents")
    }
    groups = brute_force_groups(fingerprints)
    expected = {
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    }
    assert set(queries.group_similar_texts(spark, larger_folder).collect()) == expected


@pytest.mark.parametrize(
    ("max_distance", "n_partitions", "block_rows"),
    [(3, None, 16), (3, 2, 2_048), (5, 3, 64)],
)
def test_groups_match_brute_force_on_skewed_fingerprints(
    spark, max_distance, n_partitions, block_rows
):
    rng = random.Random(max_distance)
    fingerprints = [
        rng.getrandbits(64) & mask
        for mask in (2**64 - 1, 2**24 - 1)
        for _ in range(150)
    ]
    while len(fingerprints) < 900:
        flipped_bits = rng.sample(range(64), rng.randint(0, max_distance + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints_df = table(
        spark,
        enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist()),
        "id bigint, node bigint",
    )
    grouped_df = simhash.group_fingerprints(
        fingerprints_df, max_distance, n_partitions=n_partitions, block_rows=block_rows
    )
    expected = brute_force_groups(dict(enumerate(fingerprints)), max_distance)
    assert dict(grouped_df.select("id", "component_id").collect()) == expected


def test_threshold_allocation_minimises_cost_without_losing_recall():
    costs = np.random.default_rng(0).random((4, 5, 50)).cumsum(axis=1)
    thresholds = simhash.allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 3 - 4 + 1).all() and len(
        np.unique(thresholds)
    ) > 2
    allocations = [
        allocation
        for allocation in itertools.product(range(5), repeat=4)
        if sum(allocation) == 4
    ]
    min_costs = np.min(
        [costs[range(4), allocation].sum(axis=0) for allocation in allocations], axis=0
    )
    np.testing.assert_allclose(
        np.take_along_axis(costs, thresholds[:, None] + 1, 1).sum(axis=(0, 1)),
        min_costs,
    )


def test_groups_correlated_bits_and_uses_fewer_bit_partitions_for_large_corpora():
    correlations = np.equal.outer(np.arange(64) % 4, np.arange(64) % 4) * 0.5
    assert sorted(map(sorted, simhash.group_bits(correlations, 4))) == [
        list(range(k, 64, 4)) for k in range(4)
    ]
    assert [
        simhash.choose_partition_count(n, 3) for n in (10**5, 10**8, 10**10)
    ] == [4, 3, 2]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    texts = [
        None,
        "",
        " \t",
        "One",
        "one  TWO",
        "ONE\ttwo",
        "É é",
        long_text,
        long_text + " more",
    ]
    rows = [
        *((doc_id, text, "web") for doc_id, text in enumerate(texts)),
        (4, "one  TWO", "web"),
        (None, generate_text(2), None),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (None, "one", "web")]))
    grouped_df = simhash.find_near_duplicate_groups(docs)
    assert grouped_df.count() == 12
    rows_by_id = collect_by_id(grouped_df.filter("doc_id IS NOT NULL"))
    assert [rows_by_id[doc_id].fingerprint for doc_id in range(9)] == [
        f"{brute_force_fingerprint(text):016x}" for text in texts
    ]
    assert [rows_by_id[doc_id].component_id for doc_id in range(9)] == [
        0,
        0,
        0,
        3,
        4,
        4,
        6,
        7,
        7,
    ]
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and sorted(
        map(str, collect_by_id(deduplicated_df))
    ) == ["0", "3", "4", "6", "7", "None"]
    assert (
        deduplicated_df.count() == 6
        and simhash.drop_near_duplicates(docs.limit(0)).collect() == []
    )


def test_long_chain_and_large_star_each_form_one_component(spark):
    edges = (
        [(i, i + 1) for i in range(300)]
        + [(-1, -i) for i in range(2, 2_000)]
        + [(5, 5), (None, 7)]
    )
    labels = dict(
        connected_components(
            table(spark, edges, "source bigint, target bigint")
        ).collect()
    )
    assert (
        len(labels) == 2_300
        and len(set(labels.values())) == 2
        and labels[0] == labels[300] != labels[-1]
    )
