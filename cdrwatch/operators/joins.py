"""Skew-aware joins to lookup tables with unique join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from cdrwatch.functions.sql import list_sql
from cdrwatch.schema import DEFAULT_SEED

MAX_BROADCAST_ROWS = 500_000
MAX_HOT_KEYS = 1_000
HOT_KEY_SAMPLE = 0.001


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    *,
    at_most: int | None = None,
) -> DataFrame:
    """Join `rows` to a narrow `lookup` with one row per key. Supports inner, left, left_semi and left_anti joins.

    The lookup is counted first, so it should be materialised or cached. A small lookup is broadcast. For a
    large one, hot keys are salted: their rows are spread across shuffle partitions and their lookup rows are
    replicated for each salt value. Sampling only selects the keys to salt; every row is joined.
    Pass the lookup's row count, or an upper bound on it, as `at_most` to skip the count job.
    """
    keys = list(keys)
    if (lookup.count() if at_most is None else at_most) <= max_broadcast_rows:
        return rows.join(broadcast(lookup), keys, how)

    key_hash_sql = f"xxhash64({list_sql(keys)})"
    key_counts_df = (
        rows.selectExpr(f"{key_hash_sql} AS digest")
        .sample(HOT_KEY_SAMPLE, DEFAULT_SEED)
        .groupBy("digest")
        .count()
    )
    hot_hashes = [
        f"{row.digest}L"
        for row in key_counts_df.filter("count > 1")
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    ]
    if not hot_hashes:
        return rows.join(lookup, keys, how)
    is_hot_key = f"{key_hash_sql} IN ({list_sql(hot_hashes)})"
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = rows.withColumn(
        "_salt", expr(f"IF({is_hot_key}, spark_partition_id() % {n_salts}, 0)")
    )
    replicated_df = lookup.withColumn(
        "_salt", expr(f"explode(sequence(0, IF({is_hot_key}, {n_salts - 1}, 0)))")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
