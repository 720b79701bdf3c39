"""Test that job output is unchanged when every task reading the input fails partway and is retried."""

import pytest
from pyspark import TaskContext

from cdrwatch.jobs import intake
from tests.helpers import assert_same_rows


def with_task_failures(df):
    """Return the same rows from tasks that fail after half a batch, then reverse each batch on retry."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                raise OSError("lost")
            yield batch[::-1]

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_load_files_is_unaffected_by_task_retries(spark, odd, tmp_path):
    lines_df = odd.table("cdr_lines")
    for name, df in {
        "undisturbed": lines_df,
        "retried": with_task_failures(lines_df),
    }.items():
        intake.load_files(df, f"{tmp_path}/{name}/table", f"{tmp_path}/{name}/rejects")
    for output in ("table", "rejects"):
        assert_same_rows(
            *(
                spark.read.parquet(f"{tmp_path}/{name}/{output}")
                for name in ("retried", "undisturbed")
            )
        )
