"""Minimum-cost edits that make conversation turns alternate, using Wagner-Fischer alignment with Ukkonen's banding.

The role initials of a well-formed conversation match `(s?(ua)+)?`. A segment of consecutive turns is encoded as a
`shape` string with one character per turn: the role initial (`s`, `u`, `a`, or `x` for any other role), in upper case
if the turn is truncated, or `-` if the turn must be deleted.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

DELETE_COST = 3
INSERT_COST = 2
REROLE_COST = 2
TRUNCATED_COST = 1
# Minimum extra cost of an insertion or deletion, given that a truncated turn incurs a cost even when it is kept.
MIN_INDEL_COST = min(INSERT_COST, DELETE_COST - TRUNCATED_COST)
FORCED_DELETE = "-"

# A state is either the most recent role initial or a sentinel for the start or end of the conversation.
START, END = "^", "$"
STATES = (START, "s", "u", "a")
# A combined path's script encodes the path chosen in each segment as one character, starting at this code point.
FIRST_CHOICE_CODE = ord("A")


class RepairPath(NamedTuple):
    """The minimum-cost path through a segment between two states. Ties go to the lexicographically smallest script."""

    script: str
    cost: int
    entry: str
    exit: str


def _valid_targets(
    entry_state: str, max_length: int, has_system: bool
) -> Iterator[str]:
    """Yield the role sequences that the grammar allows after `entry_state`."""
    alternating = ("au" if entry_state == "u" else "ua") * max_length
    for length in range(max_length + 1):
        yield alternating[:length]
        if entry_state == START and has_system:
            yield "s" + alternating[:length]


def _candidate_edits(
    shape: str, target: str, i: int, j: int, is_last: bool
) -> Iterator[tuple[str, int, tuple[int, int]]]:
    """Yield `(op, cost, next_cell)` for each valid edit after aligning `i` turns with `j` roles, in ASCII order of op.

    An inserted turn belongs to the segment of the following turn, so only a conversation's last segment may end with
    an insertion.
    """
    turn = shape[i : i + 1]
    target_role = target[j : j + 1]
    if turn:
        yield "D", DELETE_COST, (i + 1, j)
    if target_role in ("u", "a") and (turn or is_last):
        yield "I", INSERT_COST, (i, j + 1)
    if target_role and turn.isalpha():
        truncation_penalty = TRUNCATED_COST * turn.isupper()
        if turn.lower() == target_role:
            yield "K", truncation_penalty, (i + 1, j + 1)
        elif target_role != "s":
            yield "R", REROLE_COST + truncation_penalty, (i + 1, j + 1)


def align(
    shape: str, target: str, is_last: bool, band_margin: int
) -> tuple[float, str]:
    """Return the minimum cost of editing `shape` into `target` and the lexicographically smallest script of that cost.

    The cost is infinite if no alignment exists. Only diagonals within `band_margin` of those between the start and
    end cells are filled. The DP table stores the remaining cost from each cell, so the traceback runs forwards and
    can pick the smallest op code at every step.
    """
    n_eligible = len(shape) - shape.count(FORCED_DELETE)
    band_low = min(0, len(target) - n_eligible) - band_margin
    band_high = max(0, len(target) - n_eligible) + band_margin
    end_cell = len(shape), len(target)
    remaining_cost, best_edit = {end_cell: 0}, {}
    for i in reversed(range(len(shape) + 1)):
        diagonal = i - shape.count(FORCED_DELETE, 0, i)
        for j in range(
            min(len(target), diagonal + band_high), max(0, diagonal + band_low) - 1, -1
        ):
            min_cost = math.inf
            for op, cost, cell in _candidate_edits(shape, target, i, j, is_last):
                if cell in remaining_cost and cost + remaining_cost[cell] < min_cost:
                    min_cost = remaining_cost[i, j] = cost + remaining_cost[cell]
                    best_edit[i, j] = op, cell
    script, cell = "", (0, 0)
    while cell in best_edit:
        op, cell = best_edit[cell]
        script += op
    return remaining_cost.get((0, 0), math.inf), script


def ways_through(shape: str, is_first: bool, is_last: bool) -> list[RepairPath]:
    """Return the best path for each (entry, exit) state pair, sorted by script. A full conversation has exactly one.

    Targets are tried in order of increasing length difference. The best cost so far bounds the number of insertions
    and deletions, which narrows the band for the next targets and prunes the rest.
    """
    n_eligible = len(shape) - shape.count(FORCED_DELETE)
    base_cost = DELETE_COST * shape.count(FORCED_DELETE) + TRUNCATED_COST * sum(
        map(str.isupper, shape)
    )
    # No optimal path costs more than deleting every turn and inserting a user/assistant pair.
    upper_bound = DELETE_COST * len(shape) + 2 * INSERT_COST + 1, ""
    best_paths = {}
    for entry_state in STATES[:1] if is_first else STATES:
        targets = _valid_targets(entry_state, 2 * n_eligible + 2, "s" in shape.lower())
        for target in sorted(targets, key=lambda target: abs(len(target) - n_eligible)):
            exit_state = target[-1:] or entry_state
            if is_last and exit_state not in (START, "a"):
                continue
            state_pair = entry_state, END if is_last else exit_state
            current_best = best_paths.get(state_pair, upper_bound)
            indel_budget = (current_best[0] - base_cost) // MIN_INDEL_COST - abs(
                len(target) - n_eligible
            )
            if (
                indel_budget >= 0
                and (candidate := align(shape, target, is_last, indel_budget // 2))
                < current_best
            ):
                best_paths[state_pair] = candidate
    return sorted(
        RepairPath(script, cost, *state_pair)
        for state_pair, (cost, script) in best_paths.items()
    )


def choose_best_paths(segments: Sequence[Sequence[RepairPath]]) -> list[RepairPath]:
    """Combine the paths of consecutive segments into the best overall paths, sorted by the edit scripts they encode.

    The edit scripts of a segment are prefix-free, so two combined paths are ordered by the first segment in which they
    differ. The result has the same form as a single segment's paths, so it can be combined again.
    """
    best_paths = {(path.entry, path.entry): (0, "") for path in segments[0]}
    for paths in segments:
        extended = {}
        for (entry_state, state), (cost, script) in best_paths.items():
            for choice_code, path in enumerate(paths, FIRST_CHOICE_CODE):
                if path.entry == state:
                    candidate = cost + path.cost, script + chr(choice_code)
                    extended[entry_state, path.exit] = min(
                        candidate, extended.get((entry_state, path.exit), candidate)
                    )
        best_paths = extended
    return sorted(
        RepairPath(script, cost, *state_pair)
        for state_pair, (cost, script) in best_paths.items()
    )
