"""Tests for URL rule matching and the propagation of block verdicts to page aliases."""

import random
from collections import Counter
from urllib.parse import urljoin

from cdrwatch.llm import queries, queries_sql, url_filters
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    collect_by_id,
    reference_connected_components,
    run_sql,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_canonical_html(link: str) -> str:
    return f'<head><LINK href="{link}" rel=canonical></head>'


def run_url_filters(spark, pages, rules=queries.URL_RULES, redirects=()):
    pages = with_conflicting_columns(table(spark, pages, PAGES_SCHEMA))
    aliases = url_filters.extract_declared_aliases(pages).union(
        table(spark, redirects, "source string, target string")
    )
    return url_filters.apply_url_rules(
        pages, url_filters.create_rules_df(spark, rules), aliases
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?/": ("a.net", "", None, "allow"),
        "http://É.net:80/\n": ("É.net:80", "/\n", None, "allow"),
        "http://planet/?u=http://a.net/": ("planet", "/", None, "allow"),
        f"://{'a.' * 5_000}org/fr/": (f"{'a.' * 5_000}org", "/fr/", "org/fr/", "allow"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = run_url_filters(spark, [(None, url, None) for url in cases] * 2).collect()
    assert len(rows) == 2 * len(cases) and rows[0].node == "mine"
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == cases
    assert run_url_filters(spark, []).collect() == []


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    meta_refresh = "<meta content='0; URL=https://a.io/1' http-equiv='Refresh'>"
    pages = [
        (1, "http://a.io/1#top", make_canonical_html("//uncrawled.net/x")),
        (2, "http://b.io/2", meta_refresh),
        (3, "http://c.org/fr/3", make_canonical_html("http://b.io/2")),
        (4, "http://hop0.io/", ""),
        (
            5,
            "http://a.io/1?other",
            f"<!-- {make_canonical_html('//x.net/')} --><script>'{make_canonical_html('//x.net/')}'</script>",
        ),
        (6, "http://d.io/", make_canonical_html("http://e.org/fr/")),
    ]
    redirects = [(f"http://hop{i}.io/", f"http://hop{i + 1}.io/") for i in range(20)]
    redirects += [
        ("http://hop20.io/", "http://example.com/de/"),
        (None, "http://x.net/"),
        ("http://d.io/", None),
    ]
    rows_by_id = collect_by_id(
        run_url_filters(spark, pages, redirects=redirects), "page_id"
    )
    assert [
        (rows_by_id[page_id].verdict, rows_by_id[page_id].blocked_alias_rule)
        for page_id in range(1, 7)
    ] == [
        *[("block", "net/")] * 2,
        ("allow", None),
        ("block", "example.com/de/"),
        *[("allow", None)] * 2,
    ]


def test_verdicts_match_reference_on_random_graph(spark):
    rng = random.Random(0)
    deep_host = "a." * 200 + "io"
    rules = [
        ("block", "a.io", "/"),
        ("block", "b.io", "/"),
        ("allow", "c.io", "/"),
        ("allow", deep_host, "/"),
    ]
    hosts = rng.choices(
        ["a.io", "b.io", "c.io", deep_host, "d.io"], [1, 1, 2, 1, 20], k=300
    )
    urls = [f"http://{host}/{page_id}" for page_id, host in enumerate(hosts)]
    edges = [rng.sample(range(300), 2) for _ in range(160)]
    components = reference_connected_components(range(300), edges)
    verdicts = {host: verdict for verdict, host, _ in rules}
    pages = [
        (page_id, url, "<p>long</p>" * 100_000 * (page_id == 0))
        for page_id, url in enumerate(urls)
    ]
    rows_by_id = collect_by_id(
        run_url_filters(spark, pages, rules, [(urls[a], urls[b]) for a, b in edges]),
        "page_id",
    )
    for page_id, host in enumerate(hosts):
        alias_hosts = [
            hosts[other_id]
            for other_id in components
            if components[other_id] == components[page_id]
        ]
        block_rules = [
            f"{alias_host}/"
            for alias_host in alias_hosts
            if verdicts.get(alias_host) == "block"
        ]
        inherited_rule = None if host in verdicts else min(block_rules, default=None)
        assert rows_by_id[page_id][-2:] == (
            verdicts.get(host, "block" if inherited_rule else "allow"),
            inherited_rule,
        )


def test_allow_rule_takes_precedence_on_tie(spark):
    rules = [
        ("block", "a.io", "/"),
        ("allow", "A.io", "/"),
        (None, "io", "/x"),
        ("block", None, None),
    ]
    assert (
        run_url_filters(spark, [(1, "http://a.io/x", None)], rules).first().verdict
        == "allow"
    )


def test_link_resolution_matches_urljoin(spark):
    links = [
        "x",
        "./x",
        "../x",
        "../../../x",
        "/x/../y?a=../b",
        "?q",
        "..",
        "https://o.io/p",
        "x?a=1&amp;b=2",
    ]
    base_urls = ["https://h.io/a/b/c?old", "https://h.io"]
    pages = table(
        spark,
        [
            (0, base_url, make_canonical_html(link))
            for base_url in base_urls
            for link in links
        ],
        PAGES_SCHEMA,
    )
    expected = [
        (base_url, urljoin(base_url, link.replace("&amp;", "&")))
        for base_url in base_urls
        for link in links
    ]
    assert sorted(url_filters.extract_declared_aliases(pages).collect()) == sorted(
        expected
    )


def test_html_regex_runs_once_and_matches_only_at_tag_start(spark, tmp_path, capsys):
    table(
        spark, [(1, "http://a.io/", make_canonical_html("/x"))], PAGES_SCHEMA
    ).write.parquet(f"{tmp_path}/pages")
    url_filters.extract_declared_aliases(
        spark.read.parquet(f"{tmp_path}/pages")
    ).explain()
    _, plan_suffix = capsys.readouterr().out.split("regexp_extract_all(")
    assert "(?is)<(?:" in plan_suffix and "|<script" not in plan_suffix


def test_extracts_aliases_from_edge_case_html(spark):
    # Synthetic pages, several of them deliberately malformed.
    link = make_canonical_html("/x")
    html_with_alias = [
        f"<body>{'é < text ' * 20_000}</body>{link}",
        f"<!-- a --><SCRIPT>\n'<!--'</ScRiPt><<scripts>{link}",
        "<link\nrel=canonical title='<b' href=/x",
        "<META HTTP-EQUIV=refresh content='0;url=/x'>",
    ]
    html_without_alias = [
        None,
        "",
        "<",
        f"<!-- {link}",
        f"<!-->{link}",
        f"<script>{link}",
        f"<meta {link}".replace("<head>", ""),
    ]
    html_without_alias += [
        link.replace("<LINK", invalid_tag)
        for invalid_tag in ("<LINKS", "< LINK", "LINK")
    ]
    pages = [
        (0, f"http://{i}.io/", html)
        for i, html in enumerate(html_with_alias + html_without_alias)
    ] + [(0, None, link)]
    expected = [
        (f"http://{i}.io/", f"http://{i}.io/x") for i in range(len(html_with_alias))
    ] + [(None, None)]
    aliases_df = url_filters.extract_declared_aliases(
        table(spark, pages * 2, PAGES_SCHEMA)
    )
    assert Counter(aliases_df.collect()) == Counter(expected * 2)


def test_variants_of_blocked_url_are_treated_as_aliases(spark, tmp_path):
    normalised_urls = {
        "http://A.net": "https://a.net/",
        "http://me@www.a.net.:80/x/index.html?utm_source=feed#top": "https://a.net/x/",
        "http://m.example.com/en/../de/?a=1&gclid=2&b": "https://example.com/de/?a=1&b",
        "http://www.io:8080/?": "https://www.io:8080/",
    }
    pages = table(
        spark,
        [
            (page_id, url, None)
            for page_id, url in enumerate([*normalised_urls, None, "a.net"])
        ],
        PAGES_SCHEMA,
    )
    assert dict(url_filters.derive_implied_aliases(pages).collect()) == normalised_urls
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    verdicts_df = (
        queries.filter_urls(spark, str(tmp_path))
        .orderBy("page_id")
        .select("rule", "verdict")
    )
    assert verdicts_df.collect() == [(None, "block")] * 3 + [(None, "allow")] * 3


def test_query_matches_sql(spark, larger_folder):
    expected = run_sql(queries_sql.URL_RULE_MATCHES, larger_folder)
    assert_same_rows(
        queries.filter_urls(spark, larger_folder).select(*expected.column_names),
        expected,
    )
