"""Rule-based URL filtering that propagates blocks to aliases, using only built-in DataFrame functions.

Redirects and canonical links identify two URLs as the same page. Each connected component of these links is a group
of aliases, and blocking one member blocks the whole group. A URL that a rule explicitly allows stays allowed.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    startswith,
    struct,
    substr,
    transform,
    when,
)

from cdrwatch.llm.columns import (
    ascii_lower,
    column,
    digest,
    let,
    create_literal_df,
    pack_columns,
    unpack_columns,
    sanitize_text,
)
from cdrwatch.llm.components import propagate_min_marks
from cdrwatch.operators.joins import join_lookup
from cdrwatch.sources.scratch import materialise

ALLOW, BLOCK = "allow", "block"
URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts also match, with an empty capture group, so that tags inside them are skipped.
# The `<` is factored out of the alternation; otherwise Java would try every alternative at every character of a page.
HEAD_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\b[^>]*))"
)
CANONICAL_LINK = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^\s"']+)"""
META_REFRESH = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^\s"']+)"""
# URL parts that are stripped during normalisation because they don't change the target page.
HOST_AFFIXES = r"^(?:[^@]*@)?(?:(?:www|m)\.(?=[^.]+\.[^.]))?|\.?(?::80|:443)?\z"
INDEX_PAGE = r"(?<=/)index\.html?\z"
TRACKING_PARAMETER = r"^(?:(?:utm_\w+|fbclid|gclid)=|\z)"
MAX_BROADCAST_RULES = 50_000


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few (verdict, host, path) rules. A large blocklist can be read into the same schema."""
    return create_literal_df(spark, rules, "verdict string, host string, path string")


def _parse_url(url: Column) -> dict[str, Column]:
    """Return the host, the path and a node key that ignores the scheme and fragment. The key is null without `://`."""
    host, path, query = (
        coalesce(regexp_extract(url, URL_PARTS, group), lit("")) for group in (1, 2, 3)
    )
    node = when(url.contains("://"), digest(concat(ascii_lower(host), path, query)))
    return {"host": ascii_lower(host), "path": path, "node": node}


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )


def _resolve_url(link: Column, base: Column) -> Column:
    """Resolve a link against the URL of the page that contains it."""
    origin = regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    base_path = regexp_extract(base, URL_PARTS, 2)
    path, suffix = (
        regexp_extract(link, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = regexp_replace(
        when(base_path == "", "/").otherwise(base_path), r"(?<=/)[^/]*\z", ""
    )
    merged_path = (
        when(path == "", base_path)
        .when(path.startswith("/"), path)
        .otherwise(concat(base_dir, path))
    )
    return (
        when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(lit("https:"), link))
        .when(link.startswith("#"), base)
        .otherwise(concat(origin, _remove_dot_segments(merged_path), suffix))
    )


def extract_declared_aliases(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Extract `source, target` URL pairs from the canonical links and meta refresh redirects in each page's HTML."""
    tags = regexp_extract_all(sanitize_text(html), lit(HEAD_TAG), 1)
    links = transform(
        tags,
        lambda tag: concat(
            *(regexp_extract(tag, regex, 1) for regex in (CANONICAL_LINK, META_REFRESH))
        ),
    )
    links_df = pages.select(
        column(url).alias("source"), explode(array_remove(links, "")).alias("link")
    )
    target = let(
        replace("link", lit("&amp;"), lit("&")),
        lambda link: _resolve_url(link, col("source")),
    )
    return links_df.select("source", target.alias("target"))


def derive_implied_aliases(pages: DataFrame, url: str = "url") -> DataFrame:
    """Map each `source` URL to its normalised `target`, mirroring the redirects that servers make by convention.

    Normalisation removes userinfo, default ports, a trailing dot and `www.` or `m.` from the host, dot segments and
    index pages from the path, and tracking parameters from the query. Several of these could otherwise bypass a rule.
    """
    host, path, query = (
        regexp_extract("source", URL_PARTS, group) for group in (1, 2, 3)
    )
    query_params = F.filter(
        split(substr(query, lit(2)), "&"),
        lambda param: ~param.rlike(TRACKING_PARAMETER),
    )
    normalised_url = concat(
        lit("https://"),
        regexp_replace(ascii_lower(host), HOST_AFFIXES, ""),
        regexp_replace(
            _remove_dot_segments(when(path == "", "/").otherwise(path)), INDEX_PAGE, ""
        ),
        regexp_replace(concat(lit("?"), array_join(query_params, "&")), r"^\?\z", ""),
    )
    urls_df = pages.select(column(url).alias("source")).filter(
        col("source").contains("://")
    )
    return urls_df.select("source", normalised_url.alias("target"))


def _matching_rules(urls_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `allows` flag for each URL with a match. Allow rules win ties."""
    valid_rules_df = rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        (col("verdict") == ALLOW).alias("allows"),
    )
    (max_labels,) = valid_rules_df.agg(F.max(size(split("domain", r"\.")))).first()
    depths = sequence(lit(1), least(size(split("host", r"\.")), lit(max_labels or 1)))
    exploded_df = urls_df.withColumn("depth", explode(depths))
    domains_df = exploded_df.selectExpr(
        "node", "path", "substring_index(host, '.', -depth) AS domain"
    )
    candidates_df = join_lookup(
        domains_df, valid_rules_df, ["domain"], max_broadcast_rows=MAX_BROADCAST_RULES
    )
    rule = concat("domain", "prefix")
    best_match = F.max(struct(length(rule), "allows", rule.alias("rule"))).alias("best")
    matches_df = (
        candidates_df.filter(startswith("path", "prefix"))
        .groupBy("node")
        .agg(best_match)
    )
    return matches_df.select("node", "best.rule", "best.allows")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, aliases: DataFrame, url: str = "url"
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `blocked_alias_rule` to each row.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. A matched URL gets that
    rule's verdict. An unmatched URL is blocked if the `source, target` aliases connect it to a blocked URL, crawled or
    not, and `blocked_alias_rule` then holds the lexicographically smallest such rule.

    The host follows the first `://` and is ASCII-lowercased. A URL that is null or lacks `://` has an empty host and
    path, has no aliases, and is allowed. Null aliases are ignored, and duplicate rows get the same result.
    """
    packed_df = pack_columns(pages, **_parse_url(column(url)))
    endpoints = [
        struct(*(v.alias(k) for k, v in _parse_url(col(end)).items())).alias(end)
        for end in ("source", "target")
    ]
    links_df = materialise(aliases.select(*endpoints)).filter(
        "source.node != target.node"
    )
    urls_df = (
        packed_df.drop("row")
        .union(links_df.select("source.*"))
        .union(links_df.select("target.*"))
    )
    matches_df = materialise(_matching_rules(urls_df.filter("node IS NOT NULL"), rules))

    edges_df = links_df.selectExpr("source.node AS source", "target.node AS target")
    blocked_df = matches_df.filter("NOT allows").selectExpr("node", "rule AS mark")
    propagated_df = propagate_min_marks(
        edges_df, blocked_df, MAX_BROADCAST_RULES
    ).withColumnRenamed("mark", "blocked_alias_rule")
    decisions_df = matches_df.unionByName(
        propagated_df.join(matches_df, "node", "left_anti"), allowMissingColumns=True
    )

    joined_df = join_lookup(
        packed_df, materialise(decisions_df), ["node"], "left", MAX_BROADCAST_RULES
    )
    is_allowed = coalesce("allows", col("blocked_alias_rule").isNull())
    result_df = joined_df.withColumn(
        "verdict", when(is_allowed, ALLOW).otherwise(BLOCK)
    )
    return unpack_columns(
        result_df, "host", "path", "rule", "verdict", "blocked_alias_rule"
    )
