"""Tests for main text extraction: block parity with the standard parser, and held-out accuracy. All pages are synthetic."""

import time
from html.parser import HTMLParser

import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from cdrwatch.llm import extraction, queries, queries_sql
from cdrwatch.llm.extraction import FEATURES, BlockClassifier, label_blocks
from cdrwatch.llm.html_blocks import (
    INLINE_TAGS,
    RAW_TEXT_TAGS,
    NON_RENDERED_TAGS,
    BlockSegmenter,
)
from cdrwatch.llm.page_layouts import generate_labelled_pages
from cdrwatch.operators.features import with_feature_vector
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    CONFLICTING_COLUMNS,
    generate_text,
    run_sql,
    read_stored_rows,
    table,
    with_conflicting_columns,
)

TITLE = generate_text(1, 6)
FIRST = generate_text(2, 50)
SECOND = generate_text(3, 70)
NOISE = generate_text(4, 45)
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>All news</a><li><a href='/us'>About us</a></ul>"
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><h2>More</h2><p>{SECOND}</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}<footer>{NOISE}</footer>
                    </article><section id="comments"><article><p>{NOISE}</article></section></main><aside>{NOISE}""",
    "classes": f"""<body class="menu-open"><div class="cookie-notice">{NOISE}</div><div class="page has-sidebar">
                   <div class="post tag-social">{ARTICLE_HTML}<div class="ad-slot">{NOISE}</div></div>
                   <div id="sidebar"><p>{NOISE}</div></div><div>{NOISE}</div>""",
    "nameless": f"<div>Site</div><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>All rights reserved.</div>",
    "tables": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{MENU_HTML}<tr><td>Written by us in 2020</table>",
    "inside a form": f"<form><nav>{MENU_HTML}</nav><div id=content>{ARTICLE_HTML}</div><footer>{NOISE}</footer></form>",
    "form inside": f"<article>{ARTICLE_HTML}<form><p>{NOISE}</p><button>Send</button></form>{MENU_HTML}</article>",
    "wrapped": f"""<div class="layout sidebar-left"><nav>{MENU_HTML}</nav><article class="post comments-open">{ARTICLE_HTML}
                   </article><div class="sidebar"><h1>About</h1><p>{NOISE}""",
    "long comments": f"<article>{ARTICLE_HTML}</article><div id=comments><h1>Replies</h1>{f'<p>{NOISE}' * 9}</div>",
}


@pytest.fixture(scope="module")
def classifier(spark):
    return BlockClassifier.fit(label_blocks(generate_labelled_pages(spark)))


def pages(spark, htmls):
    return table(spark, enumerate(htmls), "page_id bigint, html string")


def texts(df) -> list[str]:
    return [row.text for row in df.orderBy("page_id").collect()]


def extract_block_texts(html: str) -> list[str]:
    return [text for text, *_ in BlockSegmenter().cut(html)]


class ReferenceBlockParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.blocks, self.is_raw = [""], False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.handle_endtag(tag)
        self.blocks[-1] += " " * (tag == "br")
        self.is_raw = tag in RAW_TEXT_TAGS | NON_RENDERED_TAGS

    def handle_endtag(self, tag):
        self.blocks += [""] * (tag not in INLINE_TAGS)
        self.is_raw = False

    def handle_data(self, data):
        self.blocks[-1] += "" if self.is_raw else data


def test_blocks_match_standard_parser(larger_folder):
    for html in [
        *LAYOUTS.values(),
        *(page["html"] for page in read_stored_rows(larger_folder, "pages")),
    ]:
        assert extract_block_texts(html) == [
            " ".join(block.split())
            for block in ReferenceBlockParser(html).blocks
            if block.strip()
        ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>un<b>bro</b>ken\n\t and&nbsp; spaced </p>", ["unbroken and spaced"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F600; &nothing; a < b",
            ["<p> &amp; é😀 ¬hing; a < b"],
        ),
        (f"&#{'9' * 5_000};&#{'0' * 5_000}65;", ["�A"]),
        ("one<br>two<br/> <BR>three", ["one two", "three"]),
        ("<p title='a > b' class=\"<x>\">text<!-- <p>no</p> --> on", ["text on"]),
        ("a<SCRIPT>if (1 < 2) write('</p>')</SCRIPT >b<style>p {}</style>c", ["abc"]),
        (
            "<p>a<svg><title>icon</title><text>x</text></svg>b<span hidden>x</span><select><option>x</select>",
            ["ab"],
        ),
        (
            "<ul><li style='display: none'>x<li>shown</ul><p hidden>x<p>too",
            ["shown", "too"],
        ),
        ("</div>kept<script>never closed", ["kept"]),
        ("kept<a href='cut", ["kept"]),
    ],
)
def test_markup_edge_cases(html, expected):
    assert extract_block_texts(html) == expected


def test_word_counts_and_link_densities():
    blocks = BlockSegmenter().cut(
        "<p><a href=x>four</a> more</p><p><a name=x>no link</a><p>これは日本語の文章です"
    )
    assert [block[1:3] for block in blocks] == [(2, 4 / 9), (2, 0), (5, 0)]


@pytest.mark.parametrize(
    ("html", "is_furniture"),
    [
        (f"<div class=menu-closed>{ARTICLE_HTML}</div>", False),
        (f"<div class=menu-closed><p>{FIRST}</div>", True),
        (f"<aside>{ARTICLE_HTML}</aside>", True),
        (f"<div role=dialog>{ARTICLE_HTML}</div>", True),
    ],
    ids=["class with a title", "class without one", "tag", "role"],
)
def test_boilerplate_flag_is_overridden_only_for_class_wrapping_title_and_most_text(
    html, is_furniture
):
    assert {
        is_boilerplate for *_, is_boilerplate, _, _ in BlockSegmenter().cut(html)
    } == {is_furniture}


def test_nested_wrappers_take_linear_time():
    start = time.process_time()
    assert len(BlockSegmenter().cut("<div class=nav><h1>x" * 30_000)) == 30_000
    assert time.process_time() - start < 5


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", '<a b="', "<!--", "<div>", "<b></i>", "<li><b>", "&#", "<p><i>x"],
)
def test_adversarial_markup_takes_linear_time(piece):
    start = time.process_time()
    BlockSegmenter().cut(piece * 100_000)
    assert time.process_time() - start < 5


def test_generalizes_to_unseen_layouts(spark, classifier):
    actual = dict(
        zip(LAYOUTS, texts(classifier.extract(pages(spark, LAYOUTS.values()))))
    )
    assert actual == dict.fromkeys(LAYOUTS, f"{TITLE}\n{FIRST}\nMore\n{SECOND}")


def test_rule_matches_trained_tree_and_is_accurate_on_held_out_pages(
    spark, monkeypatch
):
    trees = []
    original_fit = DecisionTreeClassifier.fit
    monkeypatch.setattr(
        extraction.DecisionTreeClassifier,
        "fit",
        lambda *args: trees.append(original_fit(*args)) or trees[0],
    )
    classifier = BlockClassifier.fit(label_blocks(generate_labelled_pages(spark)))
    held_out_df = generate_labelled_pages(spark, seed=7)
    predictions_df = (
        trees[0]
        .transform(with_feature_vector(label_blocks(held_out_df), FEATURES))
        .select("label", "prediction")
    )
    labels, predictions = predictions_df.toPandas().to_numpy().T
    assert (
        sum(row.n_kept_blocks for row in classifier.extract(held_out_df).collect())
        == predictions.sum()
    )
    assert (labels == predictions).mean() > 0.98
    assert all(
        FEATURES[name] in classifier.rule
        for name in ("n_words", "link_density", "next_n_words")
    )


def test_different_labels_train_different_tree(spark):
    html = f"<nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article>"
    menus_only_df = table(
        spark, [(html, "Home\nAll news\nAbout us")] * 3, "html string, text string"
    )
    classifier = BlockClassifier.fit(label_blocks(menus_only_df))
    assert texts(classifier.extract(pages(spark, [html]))) == [
        menus_only_df.first().text
    ]
    with pytest.raises(ValueError, match="no labelled blocks"):
        BlockClassifier.fit(label_blocks(menus_only_df.limit(0)))


def test_edge_case_pages(spark, classifier):
    paragraphs = [generate_text(seed, 20) for seed in range(20_000)]
    htmls = [
        None,
        "",
        "<html></html>",
        f"<nav>{MENU_HTML}</nav>",
        FIRST,
        FIRST,
        f"<article><p>{'<p>'.join(paragraphs)}",
    ]
    extracted_df = classifier.extract(
        with_conflicting_columns(pages(spark, htmls)).selectExpr(
            "*", "1 AS text", "2 AS blocks"
        )
    )
    assert texts(extracted_df) == ["", "", "", "", FIRST, FIRST, "\n".join(paragraphs)]
    assert extracted_df.columns == [
        "page_id",
        "html",
        *CONFLICTING_COLUMNS,
        "blocks",
        "text",
        "n_blocks",
        "n_kept_blocks",
    ]
    assert texts(classifier.extract(pages(spark, []))) == []


def test_query_extracts_articles_from_stored_pages_without_shuffle(
    spark, largest_folder, capsys
):
    extracted_df = queries.extract_main_texts(spark, largest_folder)
    assert_same_rows(
        extracted_df.select("page_id", "text", "n_chars"),
        run_sql(queries_sql.ARTICLE_TEXTS, largest_folder),
    )
    extracted_df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
