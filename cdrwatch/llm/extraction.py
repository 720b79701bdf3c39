"""Extract the main text of web pages using shallow features of their text blocks (Kohlschütter et al., 2010).

Each page is a flat list of blocks. A decision tree classifies a block as content or boilerplate by the word count and
link density of the block and its two neighbours. These alone can't distinguish a short paragraph from an advert or a
long one from a reader's comment, so the tree also uses semantic hints from the enclosing elements. The tree is trained
with MLlib and compiled to a SQL filter over each page's block array, so extraction needs no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrwatch.functions.sql import double_sql
from cdrwatch.llm.batches import objects, make_text_udf
from cdrwatch.llm.columns import pack_columns, unpack_columns, sanitize_text
from cdrwatch.llm.html_blocks import BLOCK_SCHEMA, BlockSegmenter
from cdrwatch.operators.features import with_feature_vector
from cdrwatch.schema import DEFAULT_SEED
from cdrwatch.sources.scratch import cached

MAX_DEPTH = 10
MIN_LEAF_BLOCKS = 3
MAX_THRESHOLDS = 256

# Feature expressions for the `block` at index `place` in a page's `blocks`. Missing neighbours count as empty blocks.
FEATURES = {
    "n_words": "block.n_words",
    "link_density": "block.link_density",
    "previous_n_words": "coalesce(get(blocks, place - 1).n_words, 0)",
    "previous_link_density": "coalesce(get(blocks, place - 1).link_density, 0)",
    "next_n_words": "coalesce(get(blocks, place + 1).n_words, 0)",
    "next_link_density": "coalesce(get(blocks, place + 1).link_density, 0)",
    "is_heading": "block.heading",
    "in_furniture": "block.furniture",
    "in_inner_form": "block.form * has_text_outside_forms",
    "mark": "block.mark",
    "marks_missed": "best_mark - block.mark",
}


def _with_blocks(pages_df: DataFrame) -> DataFrame:
    """Replace `html` with its `blocks` and the page-level columns that the features depend on."""

    def make_segmenter():
        segmenter = BlockSegmenter()
        return lambda pages: [segmenter.cut(page) for page in objects(pages)]

    segmented_df = pages_df.withColumn(
        "blocks", make_text_udf(make_segmenter, f"array<{BLOCK_SCHEMA}>")("html")
    ).drop("html")
    return segmented_df.selectExpr(
        "*",
        "array_max(transform(blocks, block -> block.mark * (1 - block.furniture))) AS best_mark",
        "int(exists(blocks, block -> block.form + block.furniture = 0)) AS has_text_outside_forms",
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree in the lines of an MLlib `toDebugString` to a SQL expression."""
    line = next(lines)
    if split := re.search(r"If \(feature (\d+) <= (\S+)\)", line):
        left_sql = _tree_to_sql(lines)
        _ = next(lines)
        right_sql = _tree_to_sql(lines)
        return f"IF({list(FEATURES.values())[int(split[1])]} <= {double_sql(split[2])}, {left_sql}, {right_sql})"
    return {"Predict: 1.0": "true", "Predict: 0.0": "false"}[line.strip()]


def label_blocks(
    pages_df: DataFrame, html: str = "html", text: str = "text"
) -> DataFrame:
    """Return each block's features and `label`, which is 1 if the block is a line of its page's ground-truth text."""
    blocks_df = _with_blocks(
        pages_df.select(
            sanitize_text(html).alias("html"),
            F.split(sanitize_text(text), "\n").alias("lines"),
        )
    )
    return blocks_df.selectExpr("*", "posexplode(blocks) AS (place, block)").selectExpr(
        *(f"{sql} AS {name}" for name, sql in FEATURES.items()),
        "int(array_contains(lines, block.text)) AS label",
    )


@dataclass(frozen=True)
class BlockClassifier:
    """A trained decision tree, stored as a SQL predicate that is true for content blocks."""

    rule: str

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, max_depth: int = MAX_DEPTH
    ) -> "BlockClassifier":
        """Train on all rows of a DataFrame in the format of `label_blocks`. Raise `ValueError` if it is empty."""
        estimator = DecisionTreeClassifier(
            maxDepth=max_depth,
            maxBins=MAX_THRESHOLDS,
            minInstancesPerNode=MIN_LEAF_BLOCKS,
            seed=DEFAULT_SEED,
        )
        with cached(
            with_feature_vector(labelled_df, FEATURES).select("features", "label")
        ) as train_df:
            if train_df.count() == 0:
                raise ValueError("There are no labelled blocks to learn from")
            _, *lines = estimator.fit(train_df).toDebugString.splitlines()
        return cls(_tree_to_sql(iter(lines)))

    def extract(self, pages_df: DataFrame, html: str = "html") -> DataFrame:
        """Add `text` (the content blocks in page order, one per line) and the counts `n_blocks` and `n_kept_blocks`.

        Character references are decoded once, and each run of whitespace, including no-break spaces, is collapsed to
        one space. Each page is parsed in full and independently, so duplicate rows are preserved. A null, empty or
        boilerplate-only page yields an empty text. Unclosed elements end with their parent or with the page.
        """
        blocks_df = _with_blocks(pack_columns(pages_df, html=sanitize_text(html)))
        content_sql = f"filter(blocks, (block, place) -> {self.rule})"
        content_df = blocks_df.selectExpr(
            "row", "size(blocks) AS n_blocks", f"{content_sql} AS kept"
        )
        text_df = content_df.selectExpr(
            "*", r"array_join(kept.text, '\n') AS text", "size(kept) AS n_kept_blocks"
        )
        return unpack_columns(text_df, "text", "n_blocks", "n_kept_blocks")
