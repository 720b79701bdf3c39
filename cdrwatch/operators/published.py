"""Reconcile published results with their source records in the archive.

Results have no record id, so the eight record fields serve as a composite join key.
"""

from pyspark.sql import DataFrame

from cdrwatch.functions.clock import utc_date
from cdrwatch.functions.sql import aliased_columns
from cdrwatch.operators.joins import join_lookup
from cdrwatch.schema import FIELDS
from cdrwatch.sources.scratch import materialise

_HAS_ALL_FIELDS = " AND ".join(f"{name} IS NOT NULL" for name in FIELDS)


def _filter_to_time_range(records: DataFrame, results: DataFrame) -> DataFrame:
    """Filter records to the results' time range, usually a few days. The predicate is pushed down to the scan."""
    min_ms, max_ms = results.selectExpr("min(time_ms)", "max(time_ms)").first()
    return records.filter(
        "false" if min_ms is None else f"time_ms BETWEEN {min_ms} AND {max_ms}"
    )


def join_scores(records: DataFrame, results: DataFrame) -> DataFrame:
    """Add `n_results` and the highest matching `result_id` with its `error`, dropping unmatched records.

    Results are first aggregated to one row per join key, so duplicates on both sides cannot fan out the join.
    """
    scores = materialise(
        results.filter(f"whole AND error IS NOT NULL AND {_HAS_ALL_FIELDS}")
        .groupBy(*FIELDS)
        .agg(
            *aliased_columns(
                n_results="count(*)",
                result_id="max(result_id)",
                error="max_by(error, result_id)",
            )
        )
    )
    return join_lookup(_filter_to_time_range(records, scores), scores, FIELDS)


def reconcile(records: DataFrame, results: DataFrame) -> DataFrame:
    """Count records, results and one-to-one matches between them per UTC date."""
    published = materialise(results.filter(_HAS_ALL_FIELDS).select(*FIELDS, "whole"))
    match_counts = (
        _filter_to_time_range(records, published)
        .selectExpr(*FIELDS, "true AS whole", "true AS is_record")
        .unionByName(published.selectExpr("*", "false AS is_record"))
        .groupBy(*FIELDS, "whole")
        .agg(
            *aliased_columns(
                n_records="count_if(is_record)", n_results="count_if(NOT is_record)"
            )
        )
        .selectExpr(
            "time_ms",
            "0L AS n_records",
            "n_results",
            "least(n_records, n_results) AS n_matched",
        )
    )
    record_counts = records.selectExpr(
        "time_ms", "1L AS n_records", "0L AS n_results", "0L AS n_matched"
    )
    return (
        record_counts.unionByName(match_counts)
        .groupBy(utc_date().alias("utc_date"))
        .agg(
            *aliased_columns(
                n_records="sum(n_records)",
                n_results="sum(n_results)",
                n_matched="sum(n_matched)",
            )
        )
        .selectExpr(
            "*",
            "n_records - n_matched AS n_unpublished",
            "n_results - n_matched AS n_surplus",
        )
    )
