"""End-to-end tests of the CLI commands against text files on disk."""

import json
import os
from itertools import groupby

import pytest
from pyspark.ml.clustering import KMeans
from pyspark.mllib.clustering import KMeansModel as RddKMeansModel

from cdrwatch.cli import COMMANDS, build_parser, main
from cdrwatch.operators.distance import DistanceModel
from cdrwatch.operators.features import with_feature_vector
from cdrwatch.plans import forests_sql
from cdrwatch.plans.inputs import Inputs, option_key
from cdrwatch.schema import FIELDS
from cdrwatch.streaming.scoring import lines_to_points
from tests.helpers import (
    assert_same_rows,
    brute_force_nearest,
    expected_rows,
    run_sql,
    write_tables,
)
from tests.odd_tables import build


def run(*args):
    main([str(arg) for arg in args])


def published(spark, path) -> list[dict]:
    return [json.loads(row.value) for row in spark.read.text(str(path)).collect()]


@pytest.fixture
def days(spark, tmp_path):
    """Write the edge-case CDR lines as daily text files with increasing modification times."""
    input_dir = tmp_path / "days"
    input_dir.mkdir()
    for i, (name, rows) in enumerate(
        groupby(build()["cdr_lines"], key=lambda row: row[1])
    ):
        (input_dir / name).write_text("".join(f"{text}\n" for _, _, text in rows))
        os.utime(input_dir / name, (1_700_000_000 + i,) * 2)
    return input_dir


@pytest.fixture
def model(spark, odd_folder, tmp_path):
    run("export-model", odd_folder, "v1", tmp_path / "v1")
    return tmp_path / "v1"


@pytest.fixture
def once(tmp_path):
    return ("--checkpoint", tmp_path / "checkpoint", "--until-caught-up")


def test_train_kmeans(spark, days, odd_folder, tmp_path, capsys):
    run("train-kmeans", days, tmp_path / "model", "--k", 7, "--seed", 1)
    lines = expected_rows("lines", odd_folder)
    saved_model = DistanceModel.load(spark, f"{tmp_path}/model")
    assert (
        len(saved_model.centres) == 7
        and f"on {len(lines)} records" in capsys.readouterr().out
    )
    assert (
        saved_model.threshold
        == brute_force_nearest(lines[["total", "utc_hour"]], saved_model.centres)[
            1
        ].max()
    )
    rejects = spark.read.parquet(f"{tmp_path}/model/rejects").collect()
    assert len(rejects) == len(build()["cdr_lines"]) - len(lines)
    assert all(
        (days / row.file_name).read_text().split("\n")[row.line_id - 1] == row.line_text
        for row in rejects
    )


@pytest.mark.parametrize("api", ["dataframe", "rdd"])
def test_import_model_loads_mllib_model(spark, odd, days, tmp_path, api):
    points_df = with_feature_vector(lines_to_points(odd.table("cdr_lines")))
    mllib_model = KMeans(k=5, seed=1).fit(points_df)
    if api == "dataframe":
        mllib_model.save(f"{tmp_path}/mllib")
    else:
        RddKMeansModel(mllib_model.clusterCenters()).save(
            spark.sparkContext, f"{tmp_path}/mllib"
        )
    run("import-model", tmp_path / "mllib", days, tmp_path / "model")
    scored = (
        DistanceModel.load(spark, f"{tmp_path}/model")
        .score(mllib_model.transform(points_df))
        .toPandas()
    )
    assert (scored.cluster_no == scored.prediction).all() and set(scored.threshold) == {
        scored.error.max()
    }


def test_set_threshold(spark, model, tmp_path):
    run("set-threshold", model, 12.5, tmp_path / "strict")
    old, new = (
        DistanceModel.load(spark, str(path)) for path in (model, tmp_path / "strict")
    )
    assert (old.threshold, new.threshold, new.centres.tolist()) == (
        2_500,
        12.5,
        old.centres.tolist(),
    )


def test_square_status_breaks_ties_by_later_line_and_ignores_stale_records(
    spark, model, tmp_path, once
):
    (input_dir := tmp_path / "inbox").mkdir()
    for name, events in {
        "z.txt": [(1, 50), (1, 50), (2, 50), (3, 50)],
        "a.txt": [(2, 40), (3, 50)],
    }.items():
        (input_dir / name).write_text(
            "".join(
                f"{square_id}\t{time_ms}\t28\t1\t\t\t\t\n"
                for square_id, time_ms in events
            )
        )
        run("square-status", input_dir, model, tmp_path / "table", *once)
    status_df = spark.read.parquet(f"{tmp_path}/table").select(
        "square_id", "message_id", "time_ms", "n_messages"
    )
    assert sorted(status_df.collect()) == [
        (1, 2, 50, 2),
        (2, 3, 50, 2),
        (3, 2**32 + 2, 50, 2),
    ]


def test_train_and_score_forest(spark, days, odd_folder, tmp_path, once, capsys):
    run("train-forest", days, tmp_path / "forest", "--trees", 5)
    scores = spark.read.parquet(f"{tmp_path}/forest/scores").toPandas()
    summary = f"{len(expected_rows('lines', odd_folder))} lines scored: {(scores.prediction == 0).sum()} in class 0"
    assert summary in capsys.readouterr().out
    run(
        "score-forest",
        days,
        tmp_path / "sink",
        tmp_path / "forest/model",
        tmp_path / "rejects",
        *once,
    )
    assert sorted(
        message["score"] for message in published(spark, tmp_path / "sink")
    ) == sorted(scores.score)


def test_detect_trains_once_and_does_not_flag_training_data(
    spark, days, odd_folder, tmp_path, once
):
    args = (
        "detect",
        days,
        days,
        tmp_path / "sink",
        tmp_path / "model",
        tmp_path / "rejects",
        *once,
    )
    run(*args)
    model_json = (tmp_path / "model/model.json").read_text()
    (days / "spike.txt").write_text("1\t1712361600000\t28\t\t\t\t\t1e6\n")
    run(*args)
    flags = [message["is_anomaly"] for message in published(spark, tmp_path / "sink")]
    assert (len(flags), sum(flags)) == (len(expected_rows("lines", odd_folder)) + 1, 1)
    assert (tmp_path / "model/model.json").read_text() == model_json


def test_backfill_limits_files_per_batch_and_processes_matching_files_once(
    spark, days, model, odd_folder, tmp_path
):
    (days / "notes.md").write_text("1\t0\t28\t1\t1\t1\t1\t1\n")
    paths = (days / "cdr-*.txt", tmp_path / "sink", model, tmp_path / "rejects")
    args = ("backfill", *paths, "--checkpoint", tmp_path / "checkpoint")
    run(*args, "--files-per-batch", 2)
    assert len(list((tmp_path / "checkpoint/scores/commits").glob("[0-9]"))) == 2
    (days / "cdr-2024-04-09.txt").write_text("1\t0\t28\t1\t1\t1\t1\t1\nbad\n")
    run(*args)
    n_valid = len(expected_rows("lines", odd_folder))
    assert len(published(spark, tmp_path / "sink")) == n_valid + 1
    assert (
        spark.read.parquet(f"{tmp_path}/rejects").count()
        == len(build()["cdr_lines"]) - n_valid + 1
    )


def test_load_and_merge(spark, days, odd_folder, tmp_path):
    run("load", days, tmp_path / "loaded", tmp_path / "rejects")
    assert spark.read.parquet(f"{tmp_path}/loaded").count() == len(
        expected_rows("lines", odd_folder)
    )
    run(
        "merge",
        days,
        tmp_path / "merged",
        tmp_path / "rejects",
        "--data-dir",
        odd_folder,
    )
    run("query", "merge_corrected_files", odd_folder, "--output", tmp_path / "expected")
    assert (
        spark.read.parquet(f"{tmp_path}/merged").count()
        == spark.read.parquet(f"{tmp_path}/expected").count()
    )


def test_archive_register_and_query_end_to_end(
    spark, days, model, odd_folder, tmp_path, capsys
):
    data_dir = tmp_path / "network"
    lines = expected_rows("lines", odd_folder)
    for pattern in ("*01.txt", "*", "*"):
        run("archive", days / pattern, data_dir, tmp_path / "rejects")
    assert capsys.readouterr().out.endswith("\n0 records added\n")
    records = Inputs(spark, str(data_dir)).records().orderBy("record_id").toPandas()
    assert records.record_id.tolist() == list(range(len(lines)))
    assert records[list(FIELDS)].equals(lines[list(FIELDS)])

    run("register-model", model, data_dir, "v1")
    run("query", "kmeans_cost", data_dir, "--output", tmp_path / "cost")
    errors = brute_force_nearest(
        lines[["total", "utc_hour"]], DistanceModel.load(spark, str(model)).centres
    )[1]
    assert tuple(spark.read.parquet(f"{tmp_path}/cost").first()) == pytest.approx(
        (len(lines), errors.sum())
    )


def test_register_model_preserves_cluster_numbers_threshold_and_valid_from(
    spark, odd, model, tmp_path
):
    run(
        "register-model", model, tmp_path, "bare", "--valid-from", "1970-01-01T00:00:01"
    )
    run(
        "register-model",
        model,
        tmp_path,
        "zoned",
        "--valid-from",
        "1970-01-01T02:00:02+02:00",
    )
    with pytest.raises(ValueError, match="taken"):
        run("register-model", model, tmp_path, "bare")
    registry = Inputs(spark, str(tmp_path)).registry
    assert registry.valid_from == {"bare": 1_000_000, "zoned": 2_000_000}
    assert_same_rows(registry["bare"].score(odd.points()), odd.scored())


def test_classify_archive(spark, odd_folder, tmp_path):
    run("export-forest", odd_folder, tmp_path / "forest")
    run("classify-archive", odd_folder, tmp_path / "forest", tmp_path / "classified")
    columns = ["record_id", "score", "prediction"]
    expected = run_sql(forests_sql.FOREST_PREDICT, odd_folder).select(columns)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/classified").select(*columns), expected
    )


def test_console_sink_prints_ten_messages_per_batch(
    days, model, tmp_path, once, capsys
):
    run("score", days, "console:", model, tmp_path / "rejects", *once)
    assert capsys.readouterr().out.count('"is_anomaly"') == 10


def test_preview_prints_each_batch(days, model, once, capsys):
    run("preview", days, model, *once)
    assert capsys.readouterr().out.count("|row_no|") == 3


def test_command_help_and_default_arguments(capsys):
    for name in COMMANDS:
        with pytest.raises(SystemExit) as exc_info:
            main([name, "--help"])
        assert exc_info.value.code == 0
    parse_args = build_parser().parse_args
    assert (
        parse_args(
            ["score", "in", "out", "model", "rejects", "--checkpoint", "c"]
        ).interval
        == "5 seconds"
    )
    forest_args = parse_args(["train-forest", "in", "out"])
    assert (forest_args.trees, forest_args.max_depth, forest_args.max_bins) == (
        50,
        30,
        10_000,
    )
    run("queries")
    assert "train_kmeans_detector: " in capsys.readouterr().out


def test_query_model_option_selects_registered_model(spark, days, tmp_path):
    (tmp_path / "data").mkdir()
    data_dir = write_tables(tmp_path / "data", build())
    run(
        "train-kmeans",
        days,
        tmp_path / "model",
        "--k",
        3,
        "--max-iterations",
        5,
        "--restarts",
        2,
    )
    run("register-model", tmp_path / "model", data_dir, "third")
    try:
        run(
            "query",
            "kmeans_score",
            data_dir,
            "--model",
            "third",
            "--output",
            tmp_path / "report",
        )
    finally:
        spark.conf.unset(option_key("model"))
    centres = DistanceModel.load(spark, f"{tmp_path}/model").centres
    errors = brute_force_nearest(
        expected_rows("records", data_dir)[["total", "utc_hour"]], centres
    )[1]
    assert sorted(spark.read.parquet(f"{tmp_path}/report").toPandas().error) == sorted(
        errors
    )


def test_forest_with_custom_features_scores_stream(
    spark, days, odd_folder, tmp_path, once
):
    options = (
        "--features",
        "internet,sms_in,utc_hour",
        "--trees",
        3,
        "--max-depth",
        3,
        "--fraction",
        0.5,
    )
    run("train-forest", days, tmp_path / "forest", *options)
    run(
        "score-forest",
        days,
        tmp_path / "results",
        tmp_path / "forest/model",
        tmp_path / "rejects",
        *once,
    )
    results = published(spark, tmp_path / "results")
    assert (
        len(results) == len(expected_rows("lines", odd_folder))
        and len({row["score"] for row in results}) > 1
    )
