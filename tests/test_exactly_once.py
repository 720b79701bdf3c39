"""Tests that streaming jobs read, write and number each message exactly once, across failures and restarts."""

import json
import os
import time
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cdrwatch.cli import main
from cdrwatch.operators import numbering
from cdrwatch.plans import live_sql
from cdrwatch.sources.files import Files
from cdrwatch.sources.scratch import create_local_df, materialise
from cdrwatch.streaming import feed, live_view, scoring, sequence
from cdrwatch.streaming.commits import BatchStateStore, commit_outputs
from cdrwatch.streaming.identity import LINE_BITS, files_table
from cdrwatch.streaming.replay import replay
from cdrwatch.streaming.runs import Run, await_queries
from cdrwatch.streaming.topics import Topic, kafka_records_to_messages
from tests.helpers import (
    arrow_table,
    assert_same_rows,
    expected_rows,
    run_sql,
    session_settings,
)
from tests.odd_tables import build
from tests.test_streaming import delete_last_commit


@pytest.fixture
def run(tmp_path):
    return Run(f"{tmp_path}/checkpoint", until_caught_up=True)


def line(square_id: int) -> str:
    return f"{square_id}\t0\t28\t1\t\t\t\t"


def inject_move_failure(patcher, path_fragment: str) -> None:
    original_move = Files.move

    def move_or_fail(fs, source, target):
        if path_fragment in target:
            raise InterruptedError("stopped by the test")
        original_move(fs, source, target)

    patcher.setattr(Files, "move", move_or_fail)


def test_single_query_reads_each_message_once_for_both_sinks(spark, odd, run, tmp_path):
    results = Topic("text", f"{tmp_path}/results")
    (query,) = scoring.score_live(
        odd.stream("cdr_messages"), odd.model, results, f"{tmp_path}/rejects", run
    )
    await_queries([query])
    n_written = (
        spark.read.text(results.location).count()
        + spark.read.parquet(f"{tmp_path}/rejects").count()
    )
    assert (
        sum(progress.numInputRows for progress in query.recentProgress)
        == n_written
        == len(build()["cdr_messages"])
    )


@pytest.mark.parametrize(
    ("step", "n_visible"),
    [("_commit", 0), ("rejects/batch_id", 0), ("results/batch_id", 1)],
)
def test_each_message_is_written_to_one_sink_after_commit_failure(
    spark, odd, run, tmp_path, monkeypatch, step, n_visible
):
    results = Topic("parquet", f"{tmp_path}/results")
    rejects = Topic("parquet", f"{tmp_path}/rejects")

    def run_scoring(threshold):
        model = odd.model.with_threshold(threshold)
        await_queries(
            scoring.score_live(
                odd.stream("cdr_messages"), model, results, rejects.location, run
            )
        )

    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        inject_move_failure(patcher, step)
        run_scoring(1.0)
    assert len(list(tmp_path.glob("*/batch_id=*"))) == n_visible
    run_scoring(2.0)
    published_df = results.published(spark, "message_id", "threshold")
    rejected_df = rejects.published(spark, "message_id")
    assert sorted(published_df.toPandas().message_id) == list(
        expected_rows("messages", odd.folder).message_id
    )
    assert_same_rows(
        rejected_df.union(published_df.drop("threshold")),
        odd.table("cdr_messages").select("message_id"),
    )
    assert published_df.select("threshold").distinct().collect() == [
        (1.0 if n_visible else 2.0,)
    ]


def test_raises_on_existing_file_sink_metadata_or_missing_batch_state(spark, tmp_path):
    (tmp_path / "second/_spark_metadata").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="file sink"):
        commit_outputs(
            [
                (Topic("parquet", f"{tmp_path}/{name}"), spark.range(1))
                for name in ("first", "second")
            ],
            0,
        )
    assert not list((tmp_path / "first").iterdir())
    with pytest.raises(FileNotFoundError, match="where batch 3 starts"):
        BatchStateStore(spark, str(tmp_path)).before(3, 0)


def test_text_file_ids_are_stable_across_restarts_and_split_sizes(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    mtimes = count(int(time.time()) - 100)
    initial_files = {
        "z first.txt": [line(i) for i in range(300)],
        "a.txt": ["", line(7), "bad", line(300)],
    }
    later_files = {"empty.txt": [], "more/a.txt": [line(300), line(301)]}

    def ingest_files(files, max_partition_bytes):
        for name, lines in files.items():
            (input_dir / name).parent.mkdir(exist_ok=True)
            (input_dir / name).write_text("".join(f"{text}\n" for text in lines))
            os.utime(input_dir / name, (next(mtimes),) * 2)
        with session_settings(
            spark, {"spark.sql.files.maxPartitionBytes": max_partition_bytes}
        ):
            for job in ("sequence", "drop-repeats"):
                main(
                    [
                        job,
                        str(input_dir),
                        f"{tmp_path}/{job}",
                        f"--checkpoint={tmp_path}/progress",
                        "--until-caught-up",
                    ]
                )

    ingest_files(initial_files, 2_000)
    delete_last_commit(f"{tmp_path}/progress")
    ingest_files(later_files, 10**6)
    file_lines = [lines for lines in (initial_files | later_files).values() if lines]
    messages = [
        ((file_no << LINE_BITS) + line_no, text)
        for file_no, lines in enumerate(file_lines)
        for line_no, text in enumerate(lines, 1)
    ]
    valid_messages = [
        (message_id, int(text.split()[0]))
        for message_id, text in messages
        if "\t" in text
    ]
    numbered_df = (
        sequence.sequence_table(spark, f"{tmp_path}/sequence")
        .read()
        .select("seq", "message_id", "square_id")
    )
    assert sorted(numbered_df.collect()) == [
        (seq, *message) for seq, message in enumerate(valid_messages)
    ]
    deduplicated_df = (
        feed.first_occurrences_table(spark, f"{tmp_path}/drop-repeats")
        .read()
        .select("square_id", "message_id")
    )
    assert sorted(deduplicated_df.collect()) == sorted(
        {
            square_id: message_id for message_id, square_id in reversed(valid_messages)
        }.items()
    )
    file_rows = (
        files_table(spark, Run(f"{tmp_path}/progress"), "sequence")
        .read()
        .orderBy("file_no")
        .collect()
    )
    assert [row.path.partition("inbox/")[2] for row in file_rows] == [
        "z%20first.txt",
        "a.txt",
        "more/a.txt",
    ]


def test_skewed_partition_numbering_is_gapless_ordered_and_idempotent(
    spark, run, tmp_path
):
    batches = [
        {0: range(10**9, 10**9 + 700), 1: range(3)},
        {7: range(2), 1: range(5, 50)},
        {0: [10**9 + 700], 1: [4]},
    ]
    records = [
        (
            partition,
            offset,
            ("bad" if offset % 9 == 8 else line(offset)).encode(),
            batch_id,
        )
        for batch_id, offsets in enumerate(batches)
        for partition in offsets
        for offset in reversed(offsets[partition])
    ]
    kafka_df = create_local_df(
        spark, records, "partition int, offset bigint, value binary, delivery int"
    )
    table = sequence.sequence_table(spark, f"{tmp_path}/table")

    def assert_numbering_is_idempotent(stream):
        await_queries(
            sequence.number_messages(kafka_records_to_messages(stream), table.path, run)
        )
        first_result = table.read().toArrow()
        delete_last_commit(run.checkpoint)
        await_queries(
            sequence.number_messages(kafka_records_to_messages(stream), table.path, run)
        )
        assert_same_rows(table.read(), first_result)
        return []

    replay(
        kafka_df.selectExpr("*", "timestamp_seconds(0) AS timestamp"),
        assert_numbering_is_idempotent,
    )
    actual = table.read().orderBy("seq").toPandas()
    assert actual.seq.tolist() == list(range(len(actual))) and actual.square_id[
        ~actual.in_order
    ].tolist() == [4]
    for partition, group in actual.groupby("partition_no"):
        valid_offsets = [
            offset
            for offsets in batches
            for offset in offsets.get(partition, ())
            if offset % 9 != 8
        ]
        assert (
            group.square_id.tolist() == valid_offsets
            and group.partition_seq.tolist() == list(range(len(valid_offsets)))
        )


def assert_dashboard_complete(spark, inputs, view_dir: str):
    expected = run_sql(live_sql.LIVE_DASHBOARD_END_TO_END, inputs.folder)
    assert_same_rows(live_view.outcomes(spark, view_dir), expected)
    points = [
        json.loads(row.value) for row in spark.read.text(f"{view_dir}/map").collect()
    ]
    located = expected.to_pandas().query("abs(lat) + abs(lon) < inf")
    assert sorted(
        (point["properties"]["message_id"], *point["geometry"]["coordinates"])
        for point in points
    ) == sorted(zip(located.message_id, located.lon, located.lat))


def test_dashboard_consumes_live_scores_and_both_queries_recover_from_failure(
    spark, odd, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    view_dir = f"{tmp_path}/view"
    results = Topic("text", f"{tmp_path}/results")
    messages = arrow_table("cdr_messages", build()["cdr_messages"]).sort_by(
        "message_id"
    )
    input_dir.mkdir()
    odd.model.save(spark, f"{tmp_path}/model")
    pq.write_table(messages[:100], input_dir / "0.parquet")
    runner = Run(f"{tmp_path}/progress", interval="200 milliseconds")
    source_df = Topic("parquet", str(input_dir)).read(spark)
    queries = live_view.start_scoring_and_live_view(
        source_df, odd.model, results, odd.table("grid_squares"), view_dir, runner
    )
    try:
        for query in queries:
            query.processAllAvailable()
        assert (
            all(query.isActive for query in queries)
            and live_view.outcomes(spark, view_dir).count() == 100
        )
    finally:
        for query in queries:
            query.stop()

    command = [
        "live",
        f"parquet:{input_dir}",
        results.location,
        f"{tmp_path}/model",
        odd.folder,
        view_dir,
    ]
    command += ["--checkpoint", runner.checkpoint, "--until-caught-up"]
    pq.write_table(messages[100:], input_dir / "1.parquet")
    for side, step in [("scoring", "results/batch_id"), ("both", "map/batch_id")]:
        with monkeypatch.context() as patcher, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            inject_move_failure(patcher, step)
            main([*command, "--side", side])
    main([*command, "--side", "dashboard"])
    assert_dashboard_complete(spark, odd, view_dir)
    assert not spark.streams.active


def test_live_view_deduplicates_results_and_quarantines_unparseable_payloads(
    spark, odd, run, tmp_path
):
    batches = [["no JSON"], [2**62 + 1, 3, 3], [3, 2**62 + 1, 2**62 + 2, 1]]
    rows = [
        (json.dumps({"message_id": message_id}), batch_id)
        for batch_id, batch in enumerate(batches)
        for message_id in batch
    ]
    results_df = create_local_df(spark, rows, "payload string, delivery int")
    grid_df = odd.table("grid_squares")
    replay(
        results_df,
        lambda stream: live_view.start_live_view(stream, grid_df, str(tmp_path), run),
    )
    view_df = (
        live_view.live_view_table(spark, str(tmp_path))
        .read()
        .select("seq", "message_id")
    )
    assert sorted(view_df.collect()) == list(enumerate([3, 2**62 + 1, 1, 2**62 + 2]))
    assert spark.read.parquet(f"{tmp_path}/unreadable").collect() == rows[:1]


def test_live_view_deduplicates_and_sorts_in_one_shuffle(
    spark, run, tmp_path, monkeypatch, capsys
):
    def explain_and_materialise(df, path):
        df.explain("formatted")
        return materialise(df, path)

    monkeypatch.setattr(numbering, "materialise", explain_and_materialise)
    # Synthetic results: duplicates, a square that is unmatched, null or duplicated in the grid, a null id, no payload.
    id_pairs = [(9, 1), (-4, None), (2, 7), (None, 1)] * 3
    payloads = [
        *(
            json.dumps({"message_id": message_id, "square_id": square_id})
            for message_id, square_id in id_pairs
        ),
        None,
        "",
    ]
    results_df = create_local_df(
        spark, [(payload, 0) for payload in payloads], "payload string, delivery int"
    )
    grid_df = create_local_df(
        spark,
        [(1, 45.0, 9.0)] * 2 + [(None, 0.0, 0.0)],
        "square_id bigint, lat double, lon double",
    )
    replay(
        results_df,
        lambda stream: live_view.start_live_view(stream, grid_df, str(tmp_path), run),
    )

    view_df = (
        live_view.live_view_table(spark, str(tmp_path))
        .read()
        .select("seq", "message_id", "lat")
    )
    assert sorted(view_df.collect()) == [
        (0, -4, None),
        (1, 2, None),
        (2, 9, 45.0),
        (2, 9, 45.0),
    ]
    assert spark.read.text(f"{tmp_path}/map").count() == 2
    assert spark.read.parquet(f"{tmp_path}/unreadable").count() == 5
    plan = capsys.readouterr().out
    assert plan.count(") Exchange") == 1 and plan.count(") Sort") == 1
