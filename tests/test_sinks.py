"""Test that retried or interrupted writes cause no duplicates or data loss."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error, substring

from tests.support import assert_same_rows, create_df, land
from tickweave.folders import Location
from tickweave.sinks.merge_table import MergeTable
from tickweave.sinks.partitions import append_missing, overwrite_serving_table

TOTALS_SCHEMA = "key string, total bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total")).filter("total <> 0")


@pytest.fixture
def totals(spark, folder) -> MergeTable:
    table = MergeTable(
        folder / "totals", TOTALS_SCHEMA, "initial", substring("key", 1, 1)
    )
    table.merge(0, create_df(spark, [("ant", 1), ("bee", 2)], TOTALS_SCHEMA), add_up)
    return table


def test_merge_rewrites_only_affected_partitions(spark, totals):
    original_files = (totals.location / "initial=b").names()
    for _ in range(2):
        totals.merge(
            1, create_df(spark, [("ant", 5), ("cat", 1)], TOTALS_SCHEMA), add_up
        )
    assert_same_rows(totals.read(), [("ant", 6), ("bee", 2), ("cat", 1)])
    assert (totals.location / "initial=b").names() == original_files


def test_merge_can_delete_all_rows_in_partition(spark, totals):
    totals.merge(1, create_df(spark, [("ant", -1)], TOTALS_SCHEMA), add_up)
    assert_same_rows(totals.read(), [("bee", 2)])


@pytest.mark.parametrize("marker", ["pending/_batch/1", "applied/1"])
def test_merge_retry_is_idempotent_on_failure_before_or_after_swap(
    spark, totals, monkeypatch, marker
):
    original_touch = Location.touch

    def failing_touch(location):
        if location.uri.endswith(marker):
            raise InterruptedError
        original_touch(location)

    updates_df = create_df(spark, [("ant", 5)], TOTALS_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "touch", failing_touch)
        totals.merge(1, updates_df, add_up)
    totals.merge(1, updates_df, add_up)
    assert_same_rows(totals.read(), [("ant", 6), ("bee", 2)])


def test_append_adds_only_missing_rows_and_ignores_uncommitted_files(
    spark, folder, tmp_path
):
    schema = "key string, day int"
    append_missing(create_df(spark, [("a", 1)], schema), folder / "table", "key", "day")
    land(
        tmp_path / "table/_temporary/0/task_1_0001_m_000000/day=1",
        pa.table({"key": ["b"]}),
    )
    append_missing(
        create_df(spark, [("a", 1), ("b", 1), ("c", 2)], schema),
        folder / "table",
        "key",
        "day",
    )
    assert_same_rows((folder / "table").read(schema), [("a", 1), ("b", 1), ("c", 2)])


def test_serving_table_overwrite_is_all_or_nothing(spark, folder):
    overwrite_serving_table(spark.range(3), folder)
    with pytest.raises(Exception, match="made to fail"):
        overwrite_serving_table(
            spark.range(1).select(raise_error("made to fail").cast("long").alias("id")),
            folder,
        )
    assert folder.read("id bigint").count() == 3
    assert_same_rows(overwrite_serving_table(spark.range(7, 8), folder), [(7,)])
    assert overwrite_serving_table(spark.range(0), folder).isEmpty()
