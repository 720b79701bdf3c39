"""Synthetic training data for the block classifier: common page layouts labelled with their main text.

The classifier uses only a block's structural features and never its words, so the layouts contain placeholder text.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from cdrwatch.schema import DEFAULT_SEED
from cdrwatch.sources.scratch import create_local_df

N_PAGES = 400

# HTML wrappers for the article and for boilerplate. The last of each group is a plain, non-semantic `<div>`.
ARTICLE_WRAPPERS = (
    "<article>{title}{body}</article>",
    "<main>{title}<article>{body}</article></main>",
    "<main>{title}{body}</main>",
    "<div>{title}{body}</div>",
)
NAMED_FURNITURE = "<aside>{}</aside>"
PLAIN_FURNITURE = "<div>{}</div>"


class _PageBuilder:
    """Builds one random page and records the lines of its main text."""

    def __init__(self, rng: random.Random):
        self.draw, self.lines = rng, []

    def words(self, word: str, min_words: int, max_words: int) -> str:
        """Repeat `word`, with the count sampled log-uniformly between `min_words` and `max_words`."""
        return " ".join(
            [word] * round(min_words * (max_words / min_words) ** self.draw.random())
        )

    def content(self, tag: str, min_words: int, max_words: int) -> str:
        self.lines.append(self.words("story", min_words, max_words))
        words = self.lines[-1].split()
        n_linked = (
            int(len(words) * self.draw.uniform(0, 0.7))
            if self.draw.random() < 0.25
            else 0
        )
        return f"<{tag}><a href=/>{' '.join(words[:n_linked])}</a> {' '.join(words[n_linked:])}</{tag}>"

    def other(self, tag: str, min_words: int, max_words: int) -> str:
        return f"<{tag}>{self.words('other', min_words, max_words)}</{tag}>"

    def links(self, max_words: int) -> str:
        items = (
            f"<li><a href=/>{self.words('other', 1, max_words)}</a>"
            for _ in range(self.draw.randint(2, 5))
        )
        return f"<ul>{''.join(items)}</ul>"

    def form(self) -> str:
        return f"<form>{self.other('p', 1, 30)}{self.other('div', 1, 4)}</form>"

    def some(self, *parts: str) -> list[str]:
        return [part for part in parts if self.draw.random() < 0.6]

    def body(self, is_semantic: bool) -> str:
        """Build the article body. Without semantic markup, only long neighbours identify a short block as content."""
        parts = []
        for i in range(self.draw.randint(1, 6)):
            if (i or is_semantic) and self.draw.random() < 0.4:
                parts.append(self.content(self.draw.choice(["h2", "p", "li"]), 1, 12))
            parts.append(self.content("p", 1 if is_semantic else 17, 300))
            if self.draw.random() < 0.2:
                advert = NAMED_FURNITURE.format(self.other("p", 1, 60))
                parts.append(self.draw.choice([advert, self.links(10), self.form()]))
        return "".join(parts)

    def html(self) -> str:
        article_wrapper = self.draw.choice(ARTICLE_WRAPPERS)
        boilerplate_wrapper = self.draw.choice([NAMED_FURNITURE, PLAIN_FURNITURE])
        is_semantic = article_wrapper != ARTICLE_WRAPPERS[-1]
        max_words = 150 if is_semantic or boilerplate_wrapper == NAMED_FURNITURE else 16
        menu = self.other("h1", 1, 4) + self.links(3)
        header_blocks = self.some(
            self.other("p", 3, max_words), menu, self.other("p", 1, max_words)
        )
        article = article_wrapper.format(
            title=self.content("h1", 1, 16), body=self.body(is_semantic)
        )
        comments = (
            self.other("h3", 1, 3)
            + self.other("p", 2, max_words)
            + self.other("p", 2, max_words)
        )
        footer_blocks = self.some(
            comments,
            self.form(),
            self.other("h3", 1, 4) + self.links(12),
            self.other("p", 3, max_words),
        )
        return "".join(
            [
                *map(boilerplate_wrapper.format, header_blocks),
                article,
                *map(boilerplate_wrapper.format, footer_blocks),
            ]
        )


def generate_labelled_pages(
    spark: SparkSession, n_pages: int = N_PAGES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate `html, text` rows. Every tenth page is wrapped in a `<form>`, mimicking some site builders."""
    rng, rows = random.Random(seed), []
    for i in range(n_pages):
        builder = _PageBuilder(rng)
        html = builder.html()
        rows.append(
            (html if i % 10 else f"<form>{html}</form>", "\n".join(builder.lines))
        )
    return create_local_df(spark, rows, "html string, text string")
