"""Tests for each corpus pipeline stage, and that native operators run entirely in the JVM."""

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from cdrwatch.llm import pii, queries, sparse_join
from cdrwatch.sources.scratch import materialise
from tests.llm.helpers import documents, generate_text, with_conflicting_columns


def test_each_stage_transforms_previous_stage_output(spark):
    # The email address is synthetic test data.
    pii_text = f"{generate_text(1)} write to jo@example.org"
    rows = [(doc_id, generate_text(doc_id), "large") for doc_id in range(10, 40)] + [
        (1, pii_text, None),
        (1, pii_text, None),
    ]
    rows += [
        (2, generate_text(11).upper(), "large"),
        (3, None, "large"),
        (4, "spam " * 100, "large"),
    ]
    rows += [(None, generate_text(5), "large")]
    docs = input_df = with_conflicting_columns(documents(spark, rows))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialise(stage(spark, docs, ""))
        stage_outputs.append(docs.collect())
    filtered_ids, deduplicated_ids, masked_ids, mixed_ids, tokenized_ids = (
        [row.doc_id for row in stage_rows] for stage_rows in stage_outputs
    )
    assert len(filtered_ids) == 34 and not {3, 4} & set(filtered_ids)
    assert len(deduplicated_ids) == 32 and set(filtered_ids) - set(
        deduplicated_ids
    ) == {11}
    (masked_row,), (original_row,) = set(stage_outputs[2]) - set(stage_outputs[1]), set(
        stage_outputs[1]
    ) - set(stage_outputs[2])
    assert (
        original_row.text == pii_text
        and "jo@example" not in masked_row.text
        and masked_row.n_chars == len(masked_row.text)
    )
    assert mixed_ids.count(1) == 3 and set(mixed_ids) < set(masked_ids)
    assert sorted(map(str, tokenized_ids)) == sorted(map(str, mixed_ids))


@pytest.mark.parametrize(
    ("stage_no", "kept"),
    list(
        enumerate(
            [[3, 4, 4, 5, None], [1, 3, 4, None], *[[1, 2, 3, 4, 4, 5, None]] * 3]
        )
    ),
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_case_rows_without_broadcast_joins(
    spark, monkeypatch, stage_no, kept
):
    monkeypatch.setattr(sparse_join.join_few, "__defaults__", (-1,))
    monkeypatch.setattr(pii, "MAX_BROADCAST_ENTITIES", -1)
    texts = [
        (1, None),
        (2, ""),
        (3, generate_text(3, 60_000)),
        (4, generate_text(4)),
        (4, generate_text(4)),
        (5, generate_text(4)),
        (None, generate_text(6)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(doc_id, text, None) for doc_id, text in texts])
    )
    _, stage = corpus_pipeline.STAGES[stage_no]
    assert (
        sorted((row.doc_id for row in stage(spark, docs, "").collect()), key=str)
        == kept
    )


def test_bloom_filter_limits_shuffled_rows_for_large_lookup(spark):
    df = spark.range(50_000)
    lookup_df = spark.range(0, 50_000, 10).selectExpr("id", "-id AS value")
    candidates_df, _ = sparse_join.split_by_bloom_filter(df, lookup_df, "id", 5_000)
    assert 5_000 <= candidates_df.count() < 5_700
    joined_df = sparse_join.join_few(df, lookup_df, "id", max_broadcast_rows=0)
    assert sorted(joined_df.collect()) == [
        (i, None if i % 10 else -i) for i in range(50_000)
    ]


def test_keyed_surrogates_are_stable_when_entity_is_added(spark):
    # The key and the email addresses are synthetic test data.
    rows = [(1, "jo@example.org", "web"), (2, "al@example.org", "web")]
    spark.conf.set(queries.SURROGATE_KEY_SETTING, "made up")
    try:
        subset_df, full_df = (
            corpus_pipeline.replace_personal_data(spark, documents(spark, rows[:n]), "")
            for n in (1, 2)
        )
    finally:
        spark.conf.unset(queries.SURROGATE_KEY_SETTING)
    assert set(subset_df.collect()) < set(full_df.collect())


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "packed_ids",
    ]
    assert result.collect() == []


@pytest.mark.parametrize(
    "query", [queries.filter_urls, queries.judge_quality, queries.mix_sources]
)
def test_native_operators_run_entirely_in_jvm(
    spark, sample_folder, query, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (writer._df.explain(), original_write(writer, path)),
    )
    query(spark, sample_folder).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 2
    assert not any(
        node in plans
        for node in (
            "Python",
            "Arrow",
            "Pandas",
            "ExistingRDD",
            "Cartesian",
            "NestedLoop",
        )
    )
