"""Join wide rows to a lookup table that matches only a few of them, without shuffling the rest."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from cdrwatch.operators.joins import MAX_BROADCAST_ROWS, join_lookup
from cdrwatch.sources.scratch import materialise

KEYS_PER_WORD = 4
MAX_FILTER_WORDS = 2_000_000


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose key may be in `keys` and those whose key definitely is not.

    The Bloom filter is a broadcast table of 64-bit words, where each key sets three bits in a single word. The false
    positive rate is about 1%, and rises once the filter reaches its size limit of `MAX_FILTER_WORDS`.
    """
    word_idx = pmod(
        xxhash64(key), lit(min(MAX_FILTER_WORDS, n_keys // KEYS_PER_WORD + 1))
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(xxhash64({salt}, {key}) & 63))" for salt in range(3)
    )
    bloom_filter = materialise(
        keys.groupBy(word_idx.alias("_word_no")).agg(
            expr(f"bit_or({mask_sql}) AS _word")
        )
    )
    joined = rows.join(broadcast(bloom_filter), word_idx == col("_word_no"), "left")
    might_match = expr(f"~coalesce(_word, 0L) & ({mask_sql}) = 0")
    return joined.filter(might_match).select(*rows.columns), joined.filter(
        ~might_match
    ).select(*rows.columns)


def join_few(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join to a materialized lookup with unique keys. If it is too large to broadcast, `rows` is scanned twice."""
    n_keys = lookup.count()
    if n_keys <= max_broadcast_rows:
        return rows.join(broadcast(lookup), key, "left")
    candidates, unmatched = split_by_bloom_filter(rows, lookup, key, n_keys)
    joined = join_lookup(
        candidates, lookup, [key], "left", max_broadcast_rows, at_most=n_keys
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)
