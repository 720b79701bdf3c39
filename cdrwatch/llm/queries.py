"""Queries that apply each corpus operator to a full stored table, using the corpus build settings."""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, size

from cdrwatch.llm import (
    conversations,
    embeddings,
    licenses,
    mixing,
    pieces,
    pii,
    quality,
    simhash,
    url_filters,
    warc,
    whitening,
)
from cdrwatch.llm.extraction import BlockClassifier, label_blocks
from cdrwatch.llm.language import LanguageModel
from cdrwatch.llm.page_layouts import generate_labelled_pages
from cdrwatch.llm.piece_model import PieceModel
from cdrwatch.sources.scratch import create_scratch_folder

TOKENIZER = "piece_bpe_32k.model"
URL_RULES = (
    (url_filters.BLOCK, "net", "/"),
    (url_filters.ALLOW, "example.net", "/en/"),
    (url_filters.BLOCK, "example.com", "/de/"),
    (url_filters.ALLOW, "org", "/fr/"),
)
MIXER = mixing.MixConfig(
    weights=lambda sources: [
        weight for weight, _ in zip(itertools.cycle((1, 2, 3)), sources)
    ]
)
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
MIN_COSINE = 0.93
SEGMENT_BYTES = 8_192
FOLDS = 5
# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.cdrwatch.surrogate_secret"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def surrogate_key(spark: SparkSession) -> bytes | None:
    """Return the session's surrogate key, if set. A fixed key keeps surrogates stable as the corpus changes."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "").encode() or None


def token_digests(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Encode and decode each document, returning digests of both results and any `extra_cols` from `round_trip`."""
    return pieces.round_trip(docs, PieceModel.load(TOKENIZER)).select(
        "doc_id",
        (length("packed_ids") / 4).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        *extra_cols,
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return token_digests(read_table(spark, data_dir, "documents"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, rule and verdict. A page matching no rule is blocked if one of its aliases is."""
    pages = read_table(spark, data_dir, "pages")
    rules = url_filters.create_rules_df(spark, URL_RULES)
    aliases = url_filters.extract_declared_aliases(pages).union(
        url_filters.derive_implied_aliases(pages)
    )
    return url_filters.apply_url_rules(
        pages.select("page_id", "url"), rules, aliases
    ).drop("url")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, with the matched spans and their template coverage."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "matches"
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it is kept, using its source as the host."""
    checked_docs = quality.check_documents(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    with_verdicts = quality.apply_host_verdicts(checked_docs.drop("text"))
    return with_verdicts.select(
        "doc_id",
        *base_cols,
        "kept",
        "failed_rules",
        "host_failure_rate",
        "host_verdict",
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when source weights cycle through 1, 2 and 3."""
    mix_plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), MIXER)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "rate", "source"
    )


def group_similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return each page's record metadata."""
    archive_dir = f"{create_scratch_folder(spark, 'warc')}/archives"
    warc.write_warc(
        read_table(spark, data_dir, "pages"),
        archive_dir,
        warc.WarcLayout(segment_bytes=SEGMENT_BYTES),
    )
    records = warc.build_record_index(warc.read_warc(spark, archive_dir))
    output_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "n_segments",
        "problem",
    )
    return records.select(*output_cols)


def group_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's count of near duplicates with the same label, its group, and whether to keep it."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds; the other fold is held out."""
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", coalesce(fold == 0, lit(True))
    )
    model = LanguageModel.fit(docs.filter(~col("held_out")))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def replace_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with the replacement spans."""
    replaced = pii.replace_personal_data(
        read_table(spark, data_dir, "documents"), surrogate_key(spark)
    )
    return replaced.select(
        "doc_id",
        "text",
        size("replacements").cast("long").alias("n_replaced"),
        "replacements",
    )


def extract_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article as plain text, one line per block, without menus, ads, comments or other boilerplate."""
    classifier = BlockClassifier.fit(label_blocks(generate_labelled_pages(spark)))
    pages = classifier.extract(read_table(spark, data_dir, "pages"))
    return pages.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_blocks",
        "n_kept_blocks",
    )


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each embedding onto all of the table's principal components, each scaled to unit variance."""
    _, whitened = whitening.whiten(
        read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    )
    return whitened.drop("embedding")


def repair_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after the minimum-cost edits that make user and assistant turns alternate."""
    return conversations.repair_conversations(
        read_table(spark, data_dir, "conversations")
    ).turns()
