"""Tests that conversation repair matches an exhaustive search over edit scripts. All turns are synthetic."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

from cdrwatch.llm import conversations, queries
from cdrwatch.llm.alignment import FIRST_CHOICE_CODE, choose_best_paths, ways_through
from cdrwatch.llm.conversations import repair_conversations
from tests.helpers import session_settings
from tests.llm.helpers import read_stored_rows, table, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"u": "user", "a": "assistant"}


def enumerate_edit_scripts(shape: str, role_codes: str = "", n_inserted: int = 0):
    """Yield `(cost, script)` for every valid edit script with at most two consecutive insertions."""
    if not re.fullmatch("s?(ua)*u?", role_codes):
        return
    if not shape and re.fullmatch("(s?(ua)+)?", role_codes):
        yield 0, ""
    edits = [("I", 2, shape, code) for code in ROLES if n_inserted < 2]
    if shape:
        edits.append(("D", 3, shape[1:], ""))
    if shape[:1].isalpha():
        edits.append(("K", shape[0].isupper(), shape[1:], shape[0].lower()))
        edits += [("R", 2 + shape[0].isupper(), shape[1:], code) for code in ROLES]
    for op, op_cost, remaining, emitted in edits:
        for cost, script in enumerate_edit_scripts(
            remaining, role_codes + emitted, (n_inserted + 1) * (op == "I")
        ):
            yield op_cost + cost, op + script


def reference_repair(turns: list[tuple]) -> tuple[tuple, list[str]]:
    """Return the expected report and lines for `turn, role, text` rows.

    Makes a backward pass over the role grammar, without a table or banding.
    """
    turns = sorted(
        ((n, role or "", text or "") for n, role, text in turns),
        key=lambda t: (t[0] is not None, *t),
    )
    faults, seen = [], set()
    for _, role, text in turns:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = (
            "duplicate"
            if (role, text) in seen
            else "truncated" * (last_char not in ".!?")
        )
        faults.append(fault if last_char else "blank")
        seen.add((role, text))

    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {
        "": (0, "", []),
        "a": (0, "", []),
        "u": (2, "I", ["assistant:"]),
        "s": (4, "II", ["user:", "assistant:"]),
    }

    def prepend_edit(op, op_cost, lines, suffix):
        return op_cost + suffix[0], op + suffix[1], lines + suffix[2]

    for (_, role, text), fault in reversed(list(zip(turns, faults))):
        options = {
            state: [prepend_edit("D", 3, [], best[state])] for state in transitions
        }
        for state, code in (
            (state, code) for state in transitions for code in transitions[state]
        ):
            if fault in ("", "truncated") and role[:1] == code:
                options[state].append(
                    prepend_edit("K", bool(fault), [f"{role}:{text}"], best[code])
                )
            if fault in ("", "truncated") and code in ROLES:
                options[state].append(
                    prepend_edit(
                        "R", 2 + bool(fault), [f"{ROLES[code]}:{text}"], best[code]
                    )
                )
        best = {state: min(candidates) for state, candidates in options.items()}
        for state in [*transitions] * 2:
            code = transitions[state][-1]
            best[state] = min(
                best[state], prepend_edit("I", 2, [f"{ROLES[code]}:"], best[code])
            )

    cost, script, lines = best[""]
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_illegal = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au")
        for a, b in itertools.pairwise(turns)
    )
    sha256 = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (
        n_gaps,
        *map(faults.count, conversations.FAULTS),
        n_illegal,
        cost,
        script,
        sha256,
    ), lines


def group_by_conversation(rows) -> dict:
    grouped = defaultdict(list)
    for conv_id, *values in rows:
        grouped[conv_id].append(tuple(values))
    return grouped


def assert_repairs_match_reference(repairs, rows):
    expected = {
        conv_id: reference_repair(turns)
        for conv_id, turns in group_by_conversation(rows).items()
    }
    assert group_by_conversation(repairs.report().collect()) == {
        conv_id: [report] for conv_id, (report, _) in expected.items()
    }
    lines = group_by_conversation(
        repairs.turns()
        .selectExpr("conv_id", "position", "role || ':' || text")
        .collect()
    )
    actual = {
        conv_id: [line for _, line in sorted(conv_lines)]
        for conv_id, conv_lines in lines.items()
    }
    assert actual == {
        conv_id: lines for conv_id, (_, lines) in expected.items() if lines
    }


def random_turns(seed: int, sizes: list[int]) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for conv_id, size in zip([None, *range(len(sizes))], sizes):
        for turn in range(size):
            role = rng.choice(
                [["user", "assistant"][turn % 2]] * 8
                + ["user", "system", "tool", "admin", "", None]
            )
            text = rng.choice(
                [f"Turn {turn}."] * 6
                + [f"Turn {turn}", f"{turn}?\n\v", "Same!", "é ", " \t", None]
            )
            rows += [
                (conv_id, rng.choice([turn] * 9 + [turn + 3, None]), role, text)
            ] * rng.choice([1] * 9 + [2])
    return rows


def test_short_shapes_get_min_cost_script_with_lexicographic_tie_break():
    rng = random.Random(0)
    shapes = [
        "".join(shape)
        for size in range(4)
        for shape in itertools.product("suaxSUAX-", repeat=size)
    ]
    for shape in [
        *shapes,
        *("".join(rng.choices("suuaaxSUA-", k=5)) for _ in range(25)),
    ]:
        (path,) = ways_through(shape, True, True)
        assert (path.cost, path.script) == min(enumerate_edit_scripts(shape)), shape


def test_chained_segments_match_full_alignment():
    rng = random.Random(1)
    for _ in range(400):
        shape, size = "".join(
            rng.choices("suuuaaaxSUA--", k=rng.randint(1, 18))
        ), rng.randint(1, 5)
        starts = range(0, len(shape), size)
        segment_paths = [
            ways_through(shape[start : start + size], start == 0, start == starts[-1])
            for start in starts
        ]
        (chained,), (full,) = choose_best_paths(segment_paths), ways_through(
            shape, True, True
        )
        script = "".join(
            paths[ord(choice) - FIRST_CHOICE_CODE].script
            for paths, choice in zip(segment_paths, chained.script)
        )
        assert (chained.cost, script) == (full.cost, full.script), shape


def test_repairs_single_conversation(spark):
    roles = "system", "user", "user", "assistant", "tool", "assistant", "user"
    texts = "Be brief.", "Hello?", "Hello?", "Here I", "Done.", "Good.", "Bye!"
    rows = [(7, 2 * i, *turn) for i, turn in enumerate(zip(roles, texts))]
    repairs = repair_conversations(table(spark, rows, TURNS_SCHEMA))
    assert repairs.report().first()[:8] == (7, 6, 0, 1, 1, 3, 3 + 1 + 2 + 2, "KKDKRKKI")
    assert [row[2:] for row in repairs.turns().orderBy("position").collect()] == [
        ("system", "Be brief.", "K", 0),
        ("user", "Hello?", "K", 2),
        ("assistant", "Here I", "K", 6),
        ("user", "Done.", "R", 8),
        ("assistant", "Good.", "K", 10),
        ("user", "Bye!", "K", 12),
        ("assistant", "", "I", None),
    ]


def test_edge_case_rows(spark):
    rows = [
        *random_turns(2, [size % 12 + 1 for size in range(300)]),
        (-1, 0, "user", "long " * 500_000),
    ]
    conflicting_df = with_conflicting_columns(
        table(spark, rows, TURNS_SCHEMA)
    ).selectExpr("*", "1 AS place", "2 AS conversation")
    assert_repairs_match_reference(repair_conversations(conflicting_df), rows)


def test_skewed_conversation_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(conversations, "CHAINED_AT_ONCE", 20)
    rows = [
        *random_turns(3, [40, 600, 4, 5, 6, 9, 1]),
        *[(0, 300, "user", "Again.")] * 300,
        *[(9, 0, "user", "")] * 12,
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        repairs = repair_conversations(
            table(spark, rows, TURNS_SCHEMA), segment_turns=5
        )
        assert (
            repairs.cut.filter("conversation.conv_id = 0")
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 1
        )
    assert_repairs_match_reference(repairs, rows)


def test_empty_input(spark):
    assert_repairs_match_reference(
        repair_conversations(table(spark, [], TURNS_SCHEMA)), []
    )


def test_query_matches_reference_on_stored_conversations(spark, larger_folder):
    stored = group_by_conversation(
        row.values() for row in read_stored_rows(larger_folder, "conversations")
    )
    repaired_df = queries.repair_conversations(spark, larger_folder).orderBy("position")
    actual = group_by_conversation(
        repaired_df.selectExpr("conv_id", "role || ':' || text").collect()
    )
    assert actual == {
        conv_id: [(line,) for line in reference_repair(turns)[1]]
        for conv_id, turns in stored.items()
    }
