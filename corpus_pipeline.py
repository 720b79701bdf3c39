"""Convert raw documents to training tokens in five stages, materialising each stage's output for the next.

Run with `python corpus_pipeline.py DATA_DIR OUTPUT`, or pass the same arguments to spark-submit. The session config
`spark.cdrwatch.surrogate_secret` is the key used to generate surrogate values for PII.

Every stage processes texts of any length without truncation, accepts nulls in any column, and returns an empty table for
empty input. All stages except the last pass extra columns through unchanged, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from cdrwatch.llm import mixing, pii, quality, queries, simhash
from cdrwatch.llm.columns import pack_columns
from cdrwatch.session import build_session
from cdrwatch.sources.files import Files
from cdrwatch.sources.scratch import materialise, get_shared_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules and the source-level check, including null and empty ones."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster: the document with the smallest id. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and update `n_chars`.

    Rows without PII, including null and empty texts, pass through unchanged. Duplicate rows are preserved.
    """
    packed_df = pack_columns(
        docs, doc_id=col("doc_id"), text=col("text")
    ).withColumnRenamed("row", "document")
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        updated_n_chars = when(size("replacements") > 0, text_length).otherwise(
            col("document.n_chars")
        )
        document = document.withField("n_chars", updated_n_chars)
    pseudonymized_df = pii.replace_personal_data(
        packed_df, queries.surrogate_key(spark)
    )
    return pseudonymized_df.select(document.alias("document")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights. Copies keep the original document id.

    Null and empty texts have no words, count towards no target and are kept once. Rows with a null source form one source.
    """
    return mixing.mix_documents(docs, queries.MIXER)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids for each row, including copies, with digests of the ids and decoded text. Null is treated as empty."""
    return queries.token_digests(docs, "packed_ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written to Parquet and read back, then deleted once the next stage's output is written.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = Files(spark).new_folder(get_shared_folder(spark), name)
        folder.remove_at_exit()
        docs = materialise(stage(spark, docs, sf_dir), f"{folder.path}/rows")
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents.parquet into training tokens."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new Parquet table")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
