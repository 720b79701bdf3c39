"""Test data builders and brute-force reference implementations for the corpus operators."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cdrwatch.sources.scratch import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Extra input columns whose names collide with output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "node",
    "id",
    "key",
    "size",
    "host",
    "words",
    "result",
    "count",
    "_salt",
    "kept",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int = 60) -> str:
    """Generate text from random words, with no repeated passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def table(spark, rows: Iterable[tuple], schema: str) -> DataFrame:
    return create_local_df(spark, rows, schema).repartition(3)


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text, source) rows."""
    return table(
        spark,
        (
            (doc_id, text, "en", source, len(text or ""))
            for doc_id, text, source in rows
        ),
        DOCUMENTS_SCHEMA,
    )


def make_numbered_documents(spark, texts: Iterable[str | None]) -> DataFrame:
    return documents(
        spark, ((doc_id, text, "web") for doc_id, text in enumerate(texts))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}


def read_stored_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(str(Path(folder, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
