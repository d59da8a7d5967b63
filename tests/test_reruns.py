"""Test job reruns after data is added or expired. All rows are synthetic, and some are intentionally malformed."""

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    collect_rows,
    run_sql,
    spark_options,
    make_trade,
    make_trade_message,
    write_tables,
)
from tickweave import schemas
from tickweave.folders import Location
from tickweave.jobs import market_catchup
from tickweave.jobs.archive import TradeArchive
from tickweave.queries import jobs, streams
from tickweave.settings import SinkSettings
from tickweave.sources.market_files import read_market_files
from tickweave.statements import load_statement
from tickweave.streaming import backfill

DAY_SECONDS = 86_400


def inject_marker_failure(monkeypatch, marker):
    original_touch = Location.touch

    def failing_touch(location):
        if marker in location.uri.rpartition("/output/")[2]:
            raise InterruptedError
        original_touch(location)

    monkeypatch.setattr(Location, "touch", failing_touch)


def spy_on_results(monkeypatch, target, name):
    results, original = [], getattr(target, name)

    def spy(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(target, name, spy)
    return results


def test_sketches_persist_after_trade_expiry_and_merge_late_trades(
    spark, tmp_path, folder
):
    def run_job(*trades):
        data_dir = write_tables(tmp_path / "data", stored_trades=trades)
        return sorted(
            collect_rows(
                jobs.approx_active_markets(spark, data_dir, (folder / "output").uri)
            )
        )

    retained = make_trade(2, 3700, base="gamma")
    assert run_job(make_trade(0, 0), make_trade(1, 10, base="beta"), retained) == [
        (timestamp_at(0), 2, 2, 2),
        (timestamp_at(3600), 1, 1, 3),
    ]
    stored = [
        retained,
        make_trade(3, 20, base="delta", written_at=timestamp_at(7300)),
        make_trade(4, 7300),
    ]
    for _ in range(2):
        assert run_job(*stored) == [
            (timestamp_at(0), 3, 3, 3),
            (timestamp_at(3600), 1, 1, 4),
            (timestamp_at(7200), 1, 1, 4),
        ]


def test_incremental_republish_emits_one_message_per_trade(spark, tmp_path, folder):
    for num_trades in (2, 5, 5):
        data_dir = write_tables(
            tmp_path / "data",
            stored_trades=[make_trade(n, -n) for n in range(num_trades)],
        )
        published_df = jobs.trade_republish(spark, data_dir, (folder / "topic").uri)
        assert_same_rows(
            published_df.select("uuid"), [(f"t{n:06d}",) for n in range(num_trades)]
        )
    assert len((folder / "topic").names()) == 2


def test_upsert_keeps_newer_rows_when_older_file_arrives_late(spark, tmp_path, folder):
    def upsert(dir_name, hour, *lines):
        rows = [
            (f"{dir_name}/2024-03-01_markets.csv", n, timestamp_at(3600 * hour), line)
            for n, line in enumerate(["h", *lines], 1)
        ]
        merged_df = jobs.market_snapshot_upsert(
            spark, write_tables(tmp_path / "data", market_csv_lines=rows), folder.uri
        )
        return sorted(collect_rows(merged_df.select("base", "price_usd", "outcome")))

    assert upsert("new", 2, "N,alpha,usd,A,U,1,2,1", "N,,usd,A,U,1,7,1") == [
        ("alpha", 2.0, "inserted")
    ]
    expected = [("alpha", 2.0, "inserted"), ("beta", 1.0, "inserted")]
    assert (
        upsert(
            "old",
            1,
            "N,alpha,usd,A,U,1,1,1",
            "N,beta,usd,B,U,1,1,1",
            ",alpha,usd,A,U,1,8,1",
        )
        == expected
    )
    assert upsert("old", 3, "N,alpha,usd,A,U,1,3,1") == [
        ("alpha", 3.0, "inserted"),
        expected[1],
    ]
    assert_same_rows(
        (folder / "quarantine").read("price_usd float, origin string"),
        [(7.0, "files"), (8.0, "files")],
    )


def test_csv_reader_assigns_deterministic_unique_ids_and_supports_schema_inference(
    tmp_path, folder
):
    (tmp_path / "2024-03-01_markets.csv").write_text(
        "a.b,c,d,e,f,g,h,i\n" + "N,alpha,usd,A,U,100,2.5,n/a\n" * 2
    )
    files = [folder / "2024-03-01_markets.csv"]
    ids = set(collect_rows(read_market_files(files).select("uuid")))
    assert len(ids) == 2 and ids == set(
        collect_rows(read_market_files(files).select("uuid"))
    )
    for infer_schema, expected_types in (
        (False, ["float"] * 3),
        (True, ["int", "double", "string"]),
    ):
        assert [
            dtype
            for _, dtype in read_market_files(files, infer_schema)
            .select(schemas.MARKET_NUMERIC_FIELDS)
            .dtypes
        ] == expected_types


def test_backfill_is_idempotent_after_checkpoint_loss(spark, awkward_dir, tmp_path):
    streams.trade_history_backfill(spark, awkward_dir, str(tmp_path))
    (tmp_path / "progress").rename(tmp_path / "lost")
    replayed_df = streams.trade_history_backfill(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        replayed_df, run_sql(load_statement("trade_history_backfill"), awkward_dir)
    )


def test_backfill_finds_high_watermark_from_latest_partition_footers(
    spark, tmp_path, monkeypatch
):
    stored = [
        make_trade(0, -DAY_SECONDS),
        make_trade(1, 0, ts=None),
        make_trade(2, 30, base=None),
        make_trade(3, 59.5),
        make_trade(3, 59.5),
    ]
    ingested_messages = [
        make_trade_message(0, -DAY_SECONDS),
        make_trade_message(1, 30, base=None),
        make_trade_message(2, 59.5),
    ]
    new_messages = [
        make_trade_message(3, 59.75),
        make_trade_message(4, 60),
        make_trade_message(4, 60),
        (0, 5, timestamp_at(61), None),
    ]
    data_dir = write_tables(
        tmp_path, stored_trades=stored, trade_messages=ingested_messages + new_messages
    )
    watermark_dfs = spy_on_results(monkeypatch, backfill, "newest")
    history_df = streams.trade_history_backfill(spark, data_dir)
    expected = [
        *(("store", row["ts"]) for row in stored),
        ("topic", timestamp_at(59.75)),
        ("topic", timestamp_at(60)),
    ]
    assert_same_rows(history_df.select("origin", "ts"), expected)

    (watermark_df,) = watermark_dfs
    assert (
        "PushedAggregation: [MAX(minute)]"
        in watermark_df._jdf.queryExecution().executedPlan().toString()
    )
    assert {file.split("/")[-2] for file in watermark_df.inputFiles()} == {
        "period=2024-03-10_00-00"
    }


@pytest.mark.parametrize("times", [[], [None], [datetime.max]])
def test_backfill_handles_empty_store_and_null_or_max_timestamps(
    spark, tmp_path, times
):
    stored = [make_trade(0, 0, ts=ts) for ts in times]
    data_dir = write_tables(
        tmp_path, stored_trades=stored, trade_messages=[make_trade_message(0)]
    )
    history_df = streams.trade_history_backfill(spark, data_dir)
    assert_same_rows(
        history_df.select("origin", "ts"),
        [*(("store", ts) for ts in times), ("topic", timestamp_at(0))],
    )


def test_market_backfill_completes_day_after_partial_connector_write(
    spark, awkward_dir, folder, monkeypatch
):
    columns = {
        **{name: name for name in ["uuid", *schemas.MARKET_FIELDS]},
        "timestamp": "ts",
    }
    warehouse = SinkSettings("orc", (folder / "warehouse").uri, columns=columns)
    original_store = market_catchup.store_markets
    original_store(
        spark.read.parquet(f"{awkward_dir}/stored_markets.parquet"), warehouse
    )

    def fail_after_partial_write(markets, sink):
        original_store(markets.filter("uuid < '8'"), sink)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(market_catchup, "store_markets", fail_after_partial_write)
        jobs.market_warehouse_catchup(spark, awkward_dir, folder.uri, warehouse)
    result_df = jobs.market_warehouse_catchup(spark, awkward_dir, folder.uri, warehouse)
    assert_same_rows(
        result_df, run_sql(load_statement("market_warehouse_catchup"), awkward_dir)
    )
    assert "2024-03-13_markets.csv" in (folder / "csv").names()


def test_compaction_removes_small_files_and_rerun_writes_only_new_partitions(
    spark, folder
):
    archive = TradeArchive(folder)
    initial_trades = [make_trade(n, 3600 * n) for n in range(5)] + [
        make_trade(5, -DAY_SECONDS, written_at=timestamp_at(0))
    ]
    archive.land(create_df(spark, initial_trades, schemas.TRADES))
    before, after = archive.compact()
    assert (before.files, after.files, before.rows, after.rows) == (5, 3, 6, 6)
    assert len((folder / "batches").names()) == 1

    late_partition = folder / "archive" / "trade_date=2024-03-09"
    original_files = late_partition.names()
    archive.land(
        create_df(spark, [*initial_trades, make_trade(6, DAY_SECONDS)], schemas.TRADES)
    )
    archive.compact()
    expected = [
        (date(2024, 3, 9), "archive", 1),
        (date(2024, 3, 10), "archive", 5),
        (date(2024, 3, 11), "open", 1),
    ]
    assert_same_rows(archive.read().groupBy("trade_date", "tier").count(), expected)
    assert (
        late_partition.names() == original_files
        and len((folder / "batches").names()) == 1
    )


@pytest.mark.parametrize("marker", ["staged", "published"])
def test_interrupted_compaction_exposes_no_duplicates_and_retry_retains_batches(
    spark, folder, monkeypatch, caplog, marker
):
    trades_df = create_df(
        spark, [make_trade(n, 3600 * n) for n in range(4)], schemas.TRADES
    )
    TradeArchive(folder / "output").land(trades_df)
    archive = TradeArchive(folder / "output")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_marker_failure(patch, marker)
        archive.compact()
    assert_same_rows(archive.read().select(trades_df.columns), trades_df)
    archive.compact()
    assert_same_rows(
        archive.read().groupBy("tier").count(), [("archive", 3), ("open", 1)]
    )
    assert len((folder / "output" / "batches").names()) == 4
    assert sum("safe to delete" in message for message in caplog.messages) == 3


def test_compaction_writes_new_partitions_once(spark, folder, monkeypatch):
    def spy_write(writer, path):
        written_paths.append(path.removeprefix(f"{folder.uri}/"))
        original_write(writer, path)

    archive = TradeArchive(folder)
    written_paths = []
    original_write = DataFrameWriter.parquet
    trades_df = create_df(
        spark, [make_trade(n, DAY_SECONDS * n) for n in range(3)], schemas.TRADES
    )
    archive.land(trades_df)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    archive.compact()
    assert written_paths == ["archive", "report"]
    assert_same_rows(archive.read().select(trades_df.columns), trades_df)


def test_failure_between_new_and_existing_partitions_preserves_edge_case_trades(
    spark, folder, monkeypatch
):
    archive = TradeArchive(folder / "output")
    first_batch = [make_trade(0, 0), make_trade(1, 3600)]
    edge_cases = [
        {},
        {},
        {},
        {"uuid": None},
        {"base": None, "price": float("nan")},
        {"ts": None},
    ]
    second_batch = [
        *(make_trade(2, DAY_SECONDS, **overrides) for overrides in edge_cases),
        make_trade(3, DAY_SECONDS + 3600),
    ]
    third_batch = [make_trade(4, 2 * DAY_SECONDS)]
    archive.land(create_df(spark, first_batch, schemas.TRADES))
    archive.compact()

    archive.land(create_df(spark, second_batch, schemas.TRADES))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_marker_failure(patch, "staged")
        archive.compact()
    assert_same_rows(
        archive.read().select(schemas.TRADE_COLUMNS),
        create_df(spark, first_batch + second_batch, schemas.TRADES),
    )

    archive = TradeArchive(folder / "output")
    archive.land(create_df(spark, third_batch, schemas.TRADES))
    archive.compact()
    assert_same_rows(
        archive.read().select(schemas.TRADE_COLUMNS),
        create_df(spark, first_batch + second_batch + third_batch, schemas.TRADES),
    )
    assert_same_rows(
        (archive.folder / "archive").read(schemas.TRADES),
        create_df(spark, first_batch + second_batch, schemas.TRADES),
    )


def test_compaction_limits_file_count_when_small_batches_inflate_size_estimate(
    spark, folder
):
    archive = TradeArchive(folder, target_bytes=20_000)
    trades_df = create_df(
        spark, [make_trade(n, 3600 * n) for n in range(22)], schemas.TRADES
    )
    archive.land(trades_df)
    before, after = archive.compact()
    assert before.bytes > 2 * archive.target_bytes and after.files == 2
    assert_same_rows(archive.read().select(trades_df.columns), trades_df)


def test_archive_row_count_uses_aggregate_pushdown_and_inherits_session_config(
    spark, folder, monkeypatch
):
    archive = TradeArchive(folder)
    assert archive.holdings().rows == 0
    archive.land(
        create_df(
            spark,
            [
                make_trade(0, 0),
                make_trade(0, 0),
                make_trade(1, 3600, uuid=None, ts=None),
            ],
            schemas.TRADES,
        )
    )
    read_results = spy_on_results(monkeypatch, Location, "read")
    with spark_options(
        spark, {"fs.example.region": "north", "spark.sql.files.maxPartitionBytes": 1000}
    ):
        assert archive.holdings().rows == 3
    (df,) = read_results
    assert (
        "PushedAggregation: [COUNT(*)]"
        in df.groupBy().count()._jdf.queryExecution().executedPlan().toString()
    )
    assert df.sparkSession.conf.get("fs.example.region") == "north"
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


def test_archive_files_are_close_to_target_size(spark, sample_dir, folder):
    jobs.trade_archive_compaction(spark, sample_dir, folder.uri, target_bytes=40_000)
    partitions = [
        folder / "archive" / name
        for name in (folder / "archive").names()
        if "=" in name
    ]
    assert all(
        partition.size_bytes() / 100_000
        <= partition.file_count()
        <= 1 + partition.size_bytes() / 20_000
        for partition in partitions
    )
    assert max(partition.file_count() for partition in partitions) > 1


def test_compaction_writes_one_file_per_task_within_target_size_despite_skew(
    spark, folder, tmp_path
):
    target_bytes = 50_000
    day_offsets = [
        day
        for day, num_trades in enumerate([1, 1, 4000, 1, 12_000, 1])
        for _ in range(num_trades)
    ]
    trades_df = create_df(
        spark,
        [
            make_trade(n, day * DAY_SECONDS + n / 10)
            for n, day in enumerate(day_offsets)
        ],
        schemas.TRADES,
    )
    archive = TradeArchive(folder, target_bytes)
    archive.land(trades_df)
    archive.compact()
    assert_same_rows(archive.read().select(trades_df.columns), trades_df)

    task_ids = [
        file.name.split("-")[1] for file in tmp_path.glob("archive/trade_date=*/part-*")
    ]
    assert len(set(task_ids)) == len(task_ids) > 5
    for partition_dir in tmp_path.glob("archive/trade_date=*"):
        file_sizes = [file.stat().st_size for file in partition_dir.glob("part-*")]
        assert (
            max(file_sizes) <= 1.1 * target_bytes
            and len(file_sizes) <= 1 + 2 * sum(file_sizes) / target_bytes
        )


def test_unknown_coin_clears_previous_dashboard_panels(spark, awkward_dir, folder):
    assert (
        jobs.selected_coin_dashboard(spark, awkward_dir, folder.uri, "beta")
        .select("panel")
        .distinct()
        .count()
        == 7
    )
    panel_sql = f"SELECT * FROM ({load_statement('latest_price')}) WHERE base = 'beta'"
    written_df = spark.read.parquet((folder / "latest_price").uri).drop("edition")
    assert_same_rows(written_df, run_sql(panel_sql, awkward_dir))
    assert (
        jobs.selected_coin_dashboard(
            spark, awkward_dir, folder.uri, "unheard-of"
        ).collect()
        == []
    )


def test_market_collect_filters_replies_by_snapshot_date(spark, tmp_path):
    fetch_times = [
        datetime(2024, 3, 1),
        datetime(2024, 3, 1, 23, 59, 59),
        datetime(2024, 3, 2),
        datetime(2024, 2, 29, 23),
    ]
    replies = [
        (n, "alpha", fetched_at, 200, '{"data":[{}]}')
        for n, fetched_at in enumerate(fetch_times)
    ]
    data_dir = write_tables(
        tmp_path, market_replies=replies, tracked_coins=[("alpha",)]
    )
    assert_same_rows(
        jobs.market_collect(spark, data_dir, dates=[date(2024, 3, 2)]).select(
            "reply_id"
        ),
        [(0,), (1,)],
    )
