"""Document-level quality rules and host classification by failure rate.

Each host's failure rate is shrunk towards the mean across hosts using a beta prior fitted to the corpus, so three
failing documents don't get a small host rejected, while three thousand do get a large one rejected. The host's verdict
then determines how strictly the rules apply to its documents. Only built-in DataFrame functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    least,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_substr,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    var_samp,
    when,
)

from cdrwatch.llm.columns import (
    WORD_PATTERN,
    ascii_lower,
    column,
    digest,
    let,
    pack_columns,
    unpack_columns,
    sanitize_text,
    words,
)
from cdrwatch.operators.joins import join_lookup
from cdrwatch.sources.scratch import materialise

SYMBOL = "[#*$%&|<>]"
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
TRUSTED = "trusted"
WATCHED = "watched"
REJECTED = "rejected"

URL_HOST = r"://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*?)\.?(?:[/?#:]|\z)"
# A registrable domain has two labels, or three under a country-code suffix such as co.uk. IP addresses don't match.
DOMAIN = (
    r"(?<![^.])[^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.0-9][^.\]]*+)\z"
)

# Minimum and maximum prior strength, as an equivalent number of documents.
PRIOR_STRENGTHS = (2.0, 1_000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Failing either base rule always rejects a document; the other rules depend on its host."""

    min_words: int = 20
    max_repeat_percent: int = 30
    window_words: int = 8
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.5
    mean_word_lengths: tuple[float, float] = (3.0, 10.0)
    trusted_below_rate: float = 0.05
    rejected_above_rate: float = 0.5
    host_margin_deviations: float = 2.0

    def base(self) -> dict[str, Column]:
        return {
            "too_short": col("n_words") < self.min_words,
            "repeated_passages": 100 * col("n_repeat_words")
            > self.max_repeat_percent * col("n_words"),
        }

    def further(self) -> dict[str, Column]:
        min_chars, max_chars = (
            length * col("n_words") for length in self.mean_word_lengths
        )
        return {
            "symbols": col("n_symbols") > self.max_symbols_per_word * col("n_words"),
            "repeated_lines": col("n_dup_lines")
            > self.max_dup_line_share * col("n_lines"),
            "word_length": ~col("word_chars").between(min_chars, max_chars),
        }


def _word_ngrams(tokens: Column, n: int) -> Column:
    """Return all space-joined word n-grams. Avoids `slice`, which would copy the whole array for each n-gram."""
    starts = sequence(lit(0), size(tokens) - n)
    ngrams = transform(
        starts,
        lambda start: concat_ws(" ", *(tokens[start + offset] for offset in range(n))),
    )
    return when(size(tokens) >= n, ngrams).otherwise(array())


def _repeated_ngram_starts(ngrams: Column) -> Column:
    """Return the sorted start positions of the n-grams that occur more than once."""

    def filter_duplicates(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda x, i: (x.text == get(sorted_ngrams, i - 1).text)
            | (x.text == get(sorted_ngrams, i + 1).text),
        )

    indexed_ngrams = transform(
        ngrams, lambda text, start: struct(text.alias("text"), start.alias("start"))
    )
    return sort_array(let(sort_array(indexed_ngrams), filter_duplicates).start)


def _count_repeated_words(ngrams: Column, n: int) -> Column:
    """Count the words covered by a repeated n-gram. Most texts have no repeats and skip the sort."""

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(n))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    all_distinct = size(array_distinct(ngrams)) == size(ngrams)
    return when(all_distinct, 0).otherwise(
        let(_repeated_ngram_starts(ngrams), count_covered_words)
    )


def check_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add the `SIGNALS` columns for each full text, plus `failed_rules` and `base_failed`, without a shuffle.

    Null text is treated as empty: all its signals are 0 and it fails `too_short`. Duplicate rows are checked
    independently.
    """
    content = col("text")
    tokenized = pack_columns(docs, text=sanitize_text(text)).withColumns(
        {
            "words": words(content),
            "lines": F.filter(
                split(content, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    ngrams = _word_ngrams(col("words"), rules.window_words)
    signals = {
        "n_words": size("words"),
        "word_chars": F.length(concat_ws("", "words")),
        "n_symbols": regexp_count(content, lit(SYMBOL)),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(
            ngrams, lambda x: _count_repeated_words(x, rules.window_words)
        ),
    }
    with_signals = tokenized.select(
        "row", *(value.cast("long").alias(name) for name, value in signals.items())
    )
    failed_rules = array_compact(
        array(
            *(
                when(condition, name)
                for name, condition in (rules.base() | rules.further()).items()
            )
        )
    )
    rule_results = {
        "failed_rules": failed_rules,
        "base_failed": array_max(array(*rules.base().values())),
    }
    return unpack_columns(
        with_signals.withColumns(rule_results), *SIGNALS, *rule_results
    )


def extract_domain(host: Column) -> Column:
    """Return a URL's registrable domain, or null if it has no host. Non-URL values are returned unchanged."""
    hostname = ascii_lower(regexp_extract(host, URL_HOST, 1))
    domain = coalesce(regexp_substr(hostname, lit(DOMAIN)), nullif(hostname, lit("")))
    return when(host.contains("://"), domain).otherwise(host)


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the beta prior's (alpha, beta) from `n_docs, n_failed` rows using the method of moments.

    Hosts are weighted equally so that a very large one doesn't dominate the prior. The variance expected from sampling
    noise is subtracted first; if none remains, the hosts are homogeneous and the prior has maximum strength.
    """
    rate = col("n_failed") / col("n_docs")
    mean, variance, noise = host_stats.agg(
        avg(rate), var_samp(rate), avg(1 / col("n_docs"))
    ).first()
    min_strength, strength = PRIOR_STRENGTHS
    if (
        variance
        and noise < 1
        and (overdispersion := (variance / (mean * (1 - mean)) - noise) / (1 - noise))
        > 0
    ):
        strength = min(max(1 / overdispersion - 1, min_strength), strength)
    return (mean or 0.0) * strength, (1 - (mean or 0.0)) * strength


def classify_hosts(
    host_stats: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the posterior mean `host_failure_rate` and `host_verdict` to materialised `n_docs, n_failed` rows.

    A host is trusted or rejected if its rate is beyond the corresponding threshold by the configured number of
    posterior standard deviations. All other hosts are watched.
    """
    alpha, beta = fit_beta_prior(host_stats)
    posterior_strength = col("n_docs") + alpha + beta
    rate = (col("n_failed") + alpha) / posterior_strength
    margin = rules.host_margin_deviations * sqrt(
        greatest(rate * (1 - rate), lit(0.0)) / (posterior_strength + 1)
    )
    verdict = (
        when(rate - margin > rules.rejected_above_rate, REJECTED)
        .when(rate + margin < rules.trusted_below_rate, TRUSTED)
        .otherwise(WATCHED)
    )
    return host_stats.withColumns(
        {"host_failure_rate": F.round(rate, 9), "host_verdict": verdict}
    )


def apply_host_verdicts(
    checked_docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Add `host_failure_rate`, `host_verdict` and `kept` to the result of `check_documents`.

    Documents from trusted hosts must pass only the base rules, those from watched hosts must pass all rules, and those
    from rejected hosts are never kept. The `host` column holds names or URLs; URLs are grouped by `extract_domain`.
    Documents with a null host get a null rate and are watched. Duplicate rows are each counted. The input is
    materialised once to avoid recomputing the signals, so drop any columns you don't need first.
    """
    rows = materialise(
        pack_columns(
            checked_docs, host=digest(extract_domain(column(host).cast("string")))
        )
    )
    has_failures = size("row.failed_rules") > 0
    verdict = col("host_verdict")
    counts = count("*").alias("n_docs"), count_if(has_failures).alias("n_failed")
    host_stats = materialise(
        rows.filter("host IS NOT NULL").groupBy("host").agg(*counts)
    )
    with_verdicts = join_lookup(
        rows, classify_hosts(host_stats, rules), ["host"], "left"
    ).fillna({"host_verdict": WATCHED})
    is_kept = when(verdict == TRUSTED, ~col("row.base_failed")).otherwise(
        (verdict == WATCHED) & ~has_failures
    )
    return unpack_columns(
        with_verdicts.withColumn("kept", is_kept),
        "host_failure_rate",
        "host_verdict",
        "kept",
    )


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Return the documents that `apply_host_verdicts` keeps, with only their original columns."""
    packed = pack_columns(
        docs, text=column(text), source=column(host)
    ).withColumnRenamed("row", "document")
    return (
        apply_host_verdicts(check_documents(packed, rules).drop("text"), rules)
        .filter("kept")
        .select("document.*")
    )
