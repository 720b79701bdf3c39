"""Resample sources to target mixture weights using entropy balancing (Hainmueller, 2012).

Among the sampling rates that meet every source's target word count, those closest in relative entropy to sampling each
document once are `min(max_copies, exp(tilt * size))`, with one tilt per source. The tilts minimise a convex dual whose
gradient and curvature are sums over the corpus. Rates are then rounded to integer copy counts in a way that preserves
the targets. Only built-in DataFrame functions are used, and texts are never shuffled.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_min,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    exp,
    expr,
    floor,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from cdrwatch.functions.draws import random_uniform
from cdrwatch.functions.sql import array_sql, aliased_columns
from cdrwatch.llm.columns import (
    column,
    create_literal_df,
    pack_columns,
    unpack_columns,
    sanitize_text,
    words,
)
from cdrwatch.schema import DEFAULT_SEED
from cdrwatch.sources.scratch import collect_bounded, materialise

MAX_SOURCES = 100_000
MAX_NEWTON_STEPS = 60
TOLERANCE = 1e-4
# At this tilt, the sampling rate of a one-word document underflows to 0 in double precision.
LOWEST_TILT = -750.0
MIN_BAND_ROWS = 256
LAST_PRIORITY = 2.0

Weights = Callable[[list[str | None]], Sequence[float]]


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], max_copies: int, share: float = 1.0
) -> list[float]:
    """Allocate `share` of all words by weight, redistributing any excess over `max_copies` times a source's size."""
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights can't be negative")
    weights = [Fraction(weight) for weight in weights]
    targets = [0.0] * len(sizes)
    remaining_words = Fraction(share) * sum(sizes)
    remaining_weight = sum(weights)
    for i in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: sizes[i] / weights[i],
    ):
        target = min(
            max_copies * sizes[i], remaining_words * weights[i] / remaining_weight
        )
        targets[i], remaining_words, remaining_weight = (
            float(target),
            remaining_words - target,
            remaining_weight - weights[i],
        )
    return targets


def _lookup_by_source(values: Sequence, kind: str = "double") -> Column:
    """Return a column that indexes `values` by each row's `source_no`."""
    return expr(f"{array_sql(values, kind)}[source_no]")


def _exact_sum(value: Column) -> Column:
    """Sum as decimals, so that the result is independent of row order and the solver is deterministic."""
    return F.sum(value.cast("decimal(38, 6)")).cast("double")


@dataclass(frozen=True)
class MixConfig:
    """Mixing parameters. Rates are tilted by `size ** length_power`; a power of 0 samples each source uniformly."""

    weights: Weights
    share: float = 1.0
    max_copies: int = 3
    length_power: float = 1.0
    seed: int = DEFAULT_SEED

    def _rate(self, tilts: Sequence[float]) -> Column:
        exponent = _lookup_by_source(tilts) * F.pow("size", self.length_power)
        return when(
            exponent >= math.log(self.max_copies), float(self.max_copies)
        ).otherwise(exp(exponent))

    def _solve_tilts(
        self, histogram_df: DataFrame, sizes: Sequence[int], targets: Sequence[float]
    ) -> list[float]:
        """Solve the dual by Newton's method, with one aggregation over the `source_no, size, n` histogram per step.

        The gradient is the sampled word count minus the target. Steps use the log of their ratio, which is nearly
        linear, and fall back to bisection if they would leave the interval that brackets the minimum.
        """
        max_tilt = math.log(self.max_copies)
        bounds = [[LOWEST_TILT, max_tilt] for _ in sizes]
        tilts = [
            (
                max_tilt
                if target >= self.max_copies * size
                else 0.0 if target else LOWEST_TILT
            )
            for size, target in zip(sizes, targets)
        ]
        for _ in range(MAX_NEWTON_STEPS):
            rate = self._rate(tilts)
            sampled_words = col("n") * col("size") * rate
            curvature = when(
                rate < self.max_copies, sampled_words * F.pow("size", self.length_power)
            ).otherwise(0)
            sums = (
                histogram_df.groupBy("source_no")
                .agg(_exact_sum(sampled_words), _exact_sum(curvature))
                .collect()
            )
            unconverged = [
                row
                for row in sums
                if abs(row[1] - targets[row[0]]) > TOLERANCE * targets[row[0]]
            ]
            if not unconverged:
                return tilts
            for i, total, slope in unconverged:
                bounds[i][total > targets[i]] = tilts[i]
                next_tilt = (
                    tilts[i] - math.log(total / targets[i]) * total / slope
                    if total and slope
                    else math.nan
                )
                tilts[i] = (
                    next_tilt
                    if bounds[i][0] < next_tilt < bounds[i][1]
                    else sum(bounds[i]) / 2
                )
        raise ArithmeticError(
            f"{len(unconverged)} sources miss their targets after {MAX_NEWTON_STEPS} Newton steps"
        )

    def _rated(self, rows: DataFrame, tilts: Sequence[float]) -> DataFrame:
        """Add `rate`, its integer part `whole`, and a random `priority` for an extra copy.

        Lower priorities are selected first, so a larger fractional part makes the extra copy more likely.
        """
        rates_df = rows.withColumn("rate", self._rate(tilts)).withColumn(
            "whole", floor("rate")
        )
        priority = random_uniform("id, size", self.seed, "mix") - (
            col("rate") - col("whole")
        )
        return rates_df.withColumn(
            "priority",
            when((col("size") > 0) & (col("whole") < self.max_copies), priority),
        )

    def _round(
        self, rates_df: DataFrame, counts: Sequence[int], targets: Sequence[float]
    ) -> tuple[list, list]:
        """Return each source's priority cutoff for an extra copy, and the further priorities that fill the gap.

        Priorities are bucketed into bands of about the square root of the source's row count. Cumulative sums over the
        bands locate the one where the target is reached, so only that band has to be sorted.
        """
        n_bands = [
            math.ceil(count / max(MIN_BAND_ROWS, math.sqrt(count))) for count in counts
        ]
        banded_df = rates_df.withColumn(
            "band",
            floor((col("priority") + 1) / 2 * _lookup_by_source(n_bands, "bigint")),
        )
        band_sums_df = banded_df.groupBy("source_no", "band").agg(
            *aliased_columns(fixed="sum(whole * size)", queued="sum(size)")
        )
        source_window = Window.partitionBy("source_no")
        eligible_words = when(col("band").isNull(), 0).otherwise(col("queued"))
        shortfall = greatest(
            _lookup_by_source(targets) - F.sum("fixed").over(source_window), lit(0.0)
        )
        budget_df = band_sums_df.withColumn(
            "spare",
            shortfall
            - F.sum(eligible_words).over(source_window.orderBy("band"))
            + eligible_words,
        )
        cutoff_bands_df = (
            budget_df.filter("spare >= 0")
            .groupBy("source_no")
            .agg(*aliased_columns(band="max(band)", spare="min(spare)"))
        )

        candidates_df = banded_df.join(
            broadcast(materialise(cutoff_bands_df)), ["source_no", "band"]
        )
        priority_sums_df = candidates_df.groupBy("source_no", "spare", "priority").agg(
            F.sum("size").alias("size")
        )
        overflow_df = priority_sums_df.withColumn(
            "through", F.sum("size").over(source_window.orderBy("priority"))
        ).filter("through > spare")
        cutoffs_df = overflow_df.groupBy("source_no").agg(
            *aliased_columns(cut="min(priority)", gap="max(spare - through + size)"),
            sort_array(collect_list(struct("priority", "size"))).alias("waiting"),
        )
        cutoffs = [LAST_PRIORITY] * len(counts)
        fill_priorities = [[] for _ in counts]
        for i, cutoff, selected in cutoffs_df.select(
            "source_no", "cut", _fill_gap(col("waiting"), col("gap"))
        ).collect():
            cutoffs[i], fill_priorities[i] = cutoff, selected
        return cutoffs, fill_priorities

    def fit(self, sizes_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Fit a sampling plan on materialised `id, source, size` rows and return a function applying it to such rows."""
        histogram_df = materialise(
            sizes_df.groupBy("source", "size").agg(F.count("*").alias("n"))
        )
        totals_df = histogram_df.groupBy("source").agg(
            F.sum("n").alias("n"), F.sum(col("n") * col("size")).alias("size")
        )
        sources = sorted(
            collect_bounded(totals_df, MAX_SOURCES, "sources"),
            key=lambda row: (row[0] is None, row[0]),
        )
        names, counts, sizes = ([row[field] for row in sources] for field in range(3))
        targets = allocate_capped_targets(
            sizes, self.weights(names), self.max_copies, self.share
        )
        schema = "source_no int, name string, source_size bigint, target double"
        lookup_df = broadcast(
            create_literal_df(
                sizes_df.sparkSession,
                zip(range(len(names)), names, sizes, targets),
                schema,
            )
        )

        def join_sources(rows: DataFrame) -> DataFrame:
            return rows.join(lookup_df, col("source").eqNullSafe(col("name")))

        tilts = self._solve_tilts(
            materialise(join_sources(histogram_df).select("source_no", "size", "n")),
            sizes,
            targets,
        )
        cutoffs, fill_priorities = self._round(
            self._rated(join_sources(sizes_df), tilts), counts, targets
        )

        def apply_plan(rows: DataFrame) -> DataFrame:
            priority = col("priority")
            has_extra_copy = (priority < _lookup_by_source(cutoffs)) | array_contains(
                _lookup_by_source(fill_priorities, "array<double>"), priority
            )
            copies = col("whole") + coalesce(has_extra_copy.cast("int"), lit(0))
            return self._rated(join_sources(rows), tilts).withColumns(
                {"copies": copies, "taken": copies * col("size")}
            )

        return apply_plan


def _fill_gap(candidates: Column, gap: Column) -> Column:
    """Greedily select the priorities of candidates that fit in `gap`, plus one more if that gets closer to the target."""

    def make_state(remaining: Column, selected: Column) -> Column:
        return struct(remaining.alias("left"), selected.alias("chosen"))

    def add_if_fits(acc: Column, row: Column) -> Column:
        updated = make_state(
            acc.left - row["size"], array_append(acc.chosen, row.priority)
        )
        return when(row["size"] <= acc.left, updated).otherwise(acc)

    def overshoot_if_closer(acc: Column) -> Column:
        improving = F.filter(candidates, lambda row: row["size"] < 2 * acc.left)
        unselected = F.filter(
            improving, lambda row: ~array_contains(acc.chosen, row.priority)
        )
        smallest = array_min(
            transform(
                unselected,
                lambda row: struct(row["size"], row.priority.alias("priority")),
            )
        )
        return array_compact(array_append(acc.chosen, smallest.priority))

    return aggregate(
        candidates,
        make_state(gap, array().cast("array<double>")),
        add_if_fits,
        overshoot_if_closer,
    )


def _with_word_counts(
    docs: DataFrame, text: str, source: str, doc_id: str
) -> DataFrame:
    word_count = F.size(words(sanitize_text(text))).cast("long")
    return pack_columns(
        docs, id=column(doc_id), source=column(source).cast("string"), size=word_count
    )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return each input row's id and source with its `size`, `source_size`, `target`, `rate`, `copies` and `taken`.

    Sizes are word counts; a null text has size 0, adds nothing to its source's total and is sampled once. Null is
    treated as its own source. `config.weights` receives the source names in code point order, with null last.
    Duplicate rows are all counted, and rows with the same source, id (including null) and size get the same number of
    copies. Raises an error if there are more than `MAX_SOURCES` sources.
    """
    sizes_df = materialise(_with_word_counts(docs, text, source, doc_id).drop("row"))
    keys = struct(col("id").alias(doc_id), col("source").alias(source))
    plan_df = config.fit(sizes_df)(sizes_df).withColumn("row", keys)
    return unpack_columns(
        plan_df, "size", "source_size", "target", "rate", "copies", "taken"
    )


def mix_documents(
    docs: DataFrame,
    config: MixConfig,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Repeat each document by the number of copies that `plan_mix` assigns it, keeping exactly the input columns."""
    sizes_df = _with_word_counts(docs, text, source, doc_id)
    plan_df = config.fit(materialise(sizes_df.drop("row")))(sizes_df)
    return plan_df.select(inline(array_repeat("row", col("copies").cast("int"))))
