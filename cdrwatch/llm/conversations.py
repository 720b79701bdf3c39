"""Repair conversations so that user and assistant turns alternate after an optional system turn.

Each conversation gets the minimum-cost edit script. Ties are broken by the lexicographic order of its audit string,
which holds the first letter of each edit. The edits and their costs are:

- Keep a turn (0), or Rerole it as user or assistant (2). Either costs 1 more if the turn is truncated.
- Delete a turn (3). Blank and duplicate turns are always deleted.
- Insert an empty user or assistant turn (2).

Most conversations fit in one segment, which is shuffled once and aligned as a whole. Longer ones are sorted and aligned
segment by segment across many tasks, and the segments' paths are merged by tree reduction. Both give the same edits.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    spark_partition_id,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cdrwatch.functions.sql import aliased_columns, struct_sql
from cdrwatch.llm.alignment import (
    FIRST_CHOICE_CODE,
    FORCED_DELETE,
    RepairPath,
    choose_best_paths,
    ways_through,
)
from cdrwatch.llm.batches import objects, make_text_udf
from cdrwatch.llm.columns import column, digest, sanitize_text
from cdrwatch.operators.joins import join_lookup
from cdrwatch.operators.numbering import number_rows
from cdrwatch.sources.scratch import materialise

SEGMENT_TURNS = 32
CHAINED_AT_ONCE = 256
FAULTS = ("blank", "duplicate", "truncated")
COUNTS = ("gaps", *FAULTS, "illegal", "cost")

_WAYS = "array<struct<script: string, cost: bigint, entry: string, exit: string>>"
_ORDER = "turn NULLS FIRST, role, text"
_TRACE = "struct(turn, left(role, 1) AS initial)"
_LAST_CHARACTER = r"right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM text), 1)"
_FAULT = """CASE WHEN last_character = '' THEN 'blank' WHEN is_repeat THEN 'duplicate'
                 WHEN last_character NOT IN ('.', '!', '?') THEN 'truncated' END"""


def _rank_turns_by_window(turns: DataFrame) -> DataFrame:
    """Add `place` (0-based rank), `n_turns`, `is_repeat` and `before` (the previous turn) using window functions."""
    return turns.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY conversation ORDER BY {_ORDER}) - 1L AS place",
        f"lag({_TRACE}) OVER (PARTITION BY conversation ORDER BY {_ORDER}) AS before",
        "count(*) OVER (PARTITION BY conversation) AS n_turns",
    ).selectExpr(
        "*",
        "place > min(place) OVER (PARTITION BY conversation, role, text) AS is_repeat",
    )


def _rank_turns_by_range_sort(turns: DataFrame) -> DataFrame:
    """Add the same columns as `_rank_turns_by_window` using a range sort and joins.

    This avoids skew: a conversation is split across tasks regardless of its length or its number of identical turns.
    """
    hashed_df = turns.withColumns(
        {
            "task": spark_partition_id(),
            "content": digest(to_json(struct("role", "text"))),
        }
    )
    numbered_df = number_rows(
        hashed_df, ["conversation", "turn", "role", "text", "task"]
    ).rows
    offsets_df = numbered_df.groupBy("conversation").agg(
        *aliased_columns(start="min(row_no)", n_turns="count(*)")
    )
    content_counts_df = numbered_df.groupBy("conversation", "content").agg(
        *aliased_columns(original="min(row_no)", copies="count(*)")
    )
    with_previous_df = numbered_df.join(
        numbered_df.selectExpr("row_no + 1 AS row_no", f"{_TRACE} AS before"),
        "row_no",
        "left",
    )
    with_offsets_df = join_lookup(
        with_previous_df, materialise(offsets_df), ["conversation"]
    )
    duplicates_df = materialise(content_counts_df.where("copies > 1"))
    return join_lookup(
        with_offsets_df, duplicates_df, ["conversation", "content"], "left"
    ).selectExpr(
        *turns.columns,
        "row_no - start AS place",
        "IF(row_no > start, before, NULL) AS before",
        "n_turns",
        "coalesce(row_no > original, false) AS is_repeat",
    )


def _align_segments(ranked_df: DataFrame, segment_turns: int) -> DataFrame:
    """Return one row per segment (`part_no` of `n_parts`) with its `turns`, fault counts and candidate paths (`ways`)."""

    def make_aligner():
        cached_align = lru_cache(maxsize=100_000)(ways_through)
        return lambda *columns: list(map(cached_align, *map(objects, columns)))

    flagged_df = ranked_df.selectExpr(
        "*", f"{_LAST_CHARACTER} AS last_character"
    ).selectExpr("*", f"{_FAULT} AS fault")
    segment_keys = aliased_columns(
        part_no=f"place div {segment_turns}",
        n_parts=f"(n_turns - 1) div {segment_turns} + 1",
    )
    segments_df = flagged_df.groupBy("conversation", *segment_keys).agg(
        *aliased_columns(
            turns="sort_array(collect_list(struct(place, turn, role, text, fault)))",
            gaps="sum(greatest(cast(turn AS decimal(20)) - before.turn - 1, 0))",
            illegal="count_if(before.initial || left(role, 1) NOT IN ('su', 'ua', 'au'))",
            **{fault: f"count_if(fault = '{fault}')" for fault in FAULTS},
        )
    )
    role_code_sql = "IF(left(t.role, 1) IN ('s', 'u', 'a'), left(t.role, 1), 'x')"
    turn_code_sql = f"CASE WHEN t.fault IS NULL THEN {role_code_sql} WHEN t.fault = 'truncated' THEN upper({role_code_sql}) END"
    encoded_turns = expr(
        f"array_join(transform(turns, t -> {turn_code_sql}), '', '{FORCED_DELETE}')"
    )
    boundary_flags = expr("part_no = 0"), expr("part_no = n_parts - 1")
    return segments_df.withColumn(
        "ways", make_text_udf(make_aligner, _WAYS)(encoded_turns, *boundary_flags)
    )


def _with_best_path(segments_df: DataFrame) -> DataFrame:
    """Add `way`, the path each materialised segment takes in its conversation's minimum-cost repair."""
    if segments_df.where("n_parts > 1").isEmpty():
        return segments_df.withColumn("way", col("ways")[0])
    arrow_type = to_arrow_type(DataType.fromDDL(_WAYS))

    @arrow_udf(_WAYS)
    def merge_paths(groups: pa.Array) -> pa.Array:
        return pa.array(
            [
                choose_best_paths(
                    [[RepairPath(**path) for path in paths] for paths in group.as_py()]
                )
                for group in groups
            ],
            arrow_type,
        )

    group_keys = aliased_columns(
        part_no=f"part_no div {CHAINED_AT_ONCE}",
        n_parts=f"(n_parts - 1) div {CHAINED_AT_ONCE} + 1",
    )
    member_aggs = aliased_columns(
        members="sort_array(collect_list(struct(part_no, ways))).ways"
    )
    groups_df = (
        segments_df.where("n_parts > 1")
        .groupBy("conversation", *group_keys)
        .agg(*member_aggs)
    )
    group_paths_df = _with_best_path(
        materialise(
            groups_df.withColumn("ways", merge_paths("members")).drop("members")
        )
    )
    choices_df = group_paths_df.selectExpr(
        "conversation", "part_no", "posexplode(split(way.script, ''))"
    ).selectExpr(
        "conversation",
        f"part_no * {CHAINED_AT_ONCE} + pos AS part_no",
        f"ascii(col) - {FIRST_CHOICE_CODE} AS choice",
    )
    with_choice_df = segments_df.join(choices_df, ["conversation", "part_no"], "left")
    return with_choice_df.withColumn("way", expr("ways[coalesce(choice, 0)]")).drop(
        "choice"
    )


def _apply_edits(segments_df: DataFrame) -> DataFrame:
    """Apply each segment's chosen path (`way`) and return its `cost`, `audit` string and `repaired` turns."""
    source_sql = (
        "IF(edit = 'I', NULL, turns[length(replace(left(way.script, step), 'I'))])"
    )
    steps_sql = f"transform(split(way.script, ''), (edit, step) -> struct(edit, {source_sql} AS source))"
    # User turns take the odd positions if the segment opens with a system turn or the previous one ends with a user turn.
    user_parity_sql = "int(way.entry = 'u' OR (steps[0].edit = 'K' AND startswith(steps[0].source.role, 's')))"
    turn_sql = struct_sql(
        role=f"IF(s.edit = 'K', s.source.role, IF(place % 2 = {user_parity_sql}, 'user', 'assistant'))",
        text="coalesce(s.source.text, '')",
        edit="s.edit",
        source_turn="s.source.turn",
    )
    return segments_df.selectExpr(
        "*", f"filter({steps_sql}, s -> s.edit != 'D') AS steps", "way.cost"
    ).selectExpr(
        "conversation",
        "part_no",
        *COUNTS,
        "way.script AS audit",
        f"transform(steps, (s, place) -> {turn_sql}) AS repaired",
    )


def _merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a sorted stream of segments to one audit string and SHA-256 digest per conversation."""
    segments = (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    )
    for _, conversation_segments in groupby(
        segments, lambda segment: segment["conversation"][0].as_py()
    ):
        audit = bytearray()
        sha256 = hashlib.sha256()
        separator = b""
        for segment in conversation_segments:
            audit += segment["audit"][0].as_buffer()
            if lines := segment["lines"][0].as_buffer().to_pybytes():
                sha256.update(separator + lines)
                separator = b"\n"
        columns = [
            segment["conversation"],
            pa.array([audit.decode()]),
            pa.array([sha256.hexdigest()]),
        ]
        yield pa.record_batch(columns, ["conversation", "audit", "repaired_sha256"])


@dataclass(frozen=True)
class RepairedSegments:
    """Repaired segments of single-segment (`whole`) and multi-segment (`cut`) conversations."""

    whole: DataFrame
    cut: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired turns as `conv_id, position, role, text, edit, source_turn`.

        `position` orders a conversation's turns from 0 and has gaps between the segments of a long conversation.
        `source_turn` is the row's original `turn`, or null for an inserted row.
        """
        exploded_df = self.whole.union(self.cut).selectExpr(
            "conversation", "part_no", "posexplode(repaired)"
        )
        return exploded_df.selectExpr(
            "conversation.conv_id", "shiftleft(part_no, 16) + pos AS position", "col.*"
        )

    def report(self) -> DataFrame:
        """Return one row per conversation with `conv_id`, the `COUNTS` columns, `audit` and `repaired_sha256`.

        `gaps` counts missing turn numbers, and `illegal` counts invalid role transitions between adjacent turns.
        The digest covers the repaired `role:text` lines. It must be computed sequentially, so each long conversation
        is streamed through a single task, which holds one batch of segments plus one byte per edit in memory.
        """
        lines_sql = (
            r"array_join(transform(repaired, t -> t.role || ':' || t.text), '\n')"
        )
        short_report_df = self.whole.selectExpr(
            "conversation",
            *COUNTS,
            "audit",
            f"sha2({lines_sql}, 256) AS repaired_sha256",
        )
        lines_df = self.cut.selectExpr(
            "conversation", "part_no", "audit", f"{lines_sql} AS lines"
        )
        sorted_df = lines_df.repartition("conversation").sortWithinPartitions(
            "conversation", "part_no"
        )
        digests_df = sorted_df.mapInArrow(
            _merge_segments, short_report_df.drop(*COUNTS).schema
        )
        counts_df = self.cut.groupBy("conversation").agg(
            *(F.sum(name).alias(name) for name in COUNTS)
        )
        report_df = short_report_df.unionByName(
            counts_df.join(digests_df.hint("merge"), "conversation")
        )
        return report_df.selectExpr(
            "conversation.conv_id",
            "try_cast(gaps AS bigint) AS gaps",
            *short_report_df.columns[2:],
        )


def repair_conversations(
    turns: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> RepairedSegments:
    """Find the minimum-cost repair of each conversation in `conv_id, turn, role, text` rows, ignoring other columns.

    Turns are ordered by `turn` (nulls first), then by role and text. Only the first matching fault is counted: blank
    (only ASCII whitespace), duplicate (same role and text as an earlier turn, including duplicate rows) or truncated
    (doesn't end in `.`, `!` or `?`). Roles are matched by their first letter. A null text is blank, a null role is
    unknown, and rows with a null `conv_id` form one conversation. Texts are never shortened. A repair may delete all
    of a conversation's turns.
    """
    if not 0 < segment_turns < 2**15:
        raise ValueError(f"Segments can't have {segment_turns} turns")
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = turns.select(
        struct("conv_id").alias("conversation"),
        column("turn").cast("long").alias("turn"),
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    )
    long_counts_df = (
        turns.groupBy("conv_id").count().where(col("count") > segment_turns)
    )
    long_keys_df = materialise(
        long_counts_df.select(struct("conv_id").alias("conversation"))
    )
    short_aligned_df = _align_segments(
        _rank_turns_by_window(
            join_lookup(keyed_df, long_keys_df, ["conversation"], "left_anti")
        ),
        segment_turns,
    )
    short_repaired_df = _apply_edits(short_aligned_df.withColumn("way", col("ways")[0]))
    if long_keys_df.isEmpty():
        return RepairedSegments(short_repaired_df, short_repaired_df.limit(0))
    long_ranked_df = _rank_turns_by_range_sort(
        join_lookup(keyed_df, long_keys_df, ["conversation"], "left_semi")
    )
    return RepairedSegments(
        short_repaired_df,
        _apply_edits(
            _with_best_path(materialise(_align_segments(long_ranked_df, segment_turns)))
        ),
    )
