"""Test that streaming output is independent of micro-batch boundaries and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.brute_force import brute_force_price_alerts
from tests.support import assert_same_rows, land, collect_rows, run_sql, spark_options
from tickweave import limits, schemas
from tickweave.queries import catalog
from tickweave.settings import Settings, SourceSettings, SummarySettings
from tickweave.statements import load_statement
from tickweave.streaming.supervisor import run_streams

TOPICS = ["trade_messages", "price_messages"]

# Streaming source tables for each query. All other input tables are fully loaded before the first run.
STREAM_INPUT_TABLES = {
    "feed_relay": TOPICS,
    "trade_stream_ingest": TOPICS,
    "price_stream_ingest": TOPICS,
    "live_feeds_run": TOPICS,
    "live_tables_expiry_run": TOPICS,
    "live_summaries_run": TOPICS,
    "trade_history_backfill": TOPICS,
    "latest_price_upsert": TOPICS,
    "stream_messages_per_minute": TOPICS,
    "stream_price_candles": TOPICS,
    "stream_sliding_volume": TOPICS,
    "stream_trade_price_check": ["stored_trades", "stored_prices"],
    "stream_trade_bursts": ["stored_trades"],
}
NUM_INPUT_BATCHES = 3


def run_with_interruptions(
    spark, query_name, source_dir, work_dir, streaming_tables, sort_columns=()
):
    """Run a streaming query after each input batch, simulating a crash before the second run's last commit."""
    data_dir = work_dir / "data"
    output_dir = work_dir / "output"
    tables = {
        table: pq.read_table(f"{source_dir}/{table}.parquet")
        for table in schemas.TABLES
    }
    for table in tables.keys() - set(streaming_tables):
        land(data_dir / f"{table}.parquet", tables[table])
    for batch_index in range(NUM_INPUT_BATCHES):
        for table in streaming_tables:
            rows = (
                tables[table].sort_by(
                    [(column, "ascending") for column in sort_columns]
                )
                if sort_columns
                else tables[table]
            )
            batch_size = rows.num_rows // NUM_INPUT_BATCHES + 1
            land(
                data_dir / f"{table}.parquet",
                rows.slice(batch_index * batch_size, batch_size),
            )
        result_df = catalog()[query_name](spark, str(data_dir), str(output_dir))
        if batch_index == 1:
            delete_last_commits(output_dir)
    return result_df


def delete_last_commits(output_dir: Path) -> None:
    commit_dirs = list(output_dir.rglob("query/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_commit = max(commit_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def expected_alerts(data_dir):
    ticks = collect_rows(
        run_sql(
            f"SELECT base, ts, uuid, price FROM ({load_statement('ticks')})", data_dir
        )
    )
    return [
        (
            *tick,
            price,
            reference_price,
            "up" if price > reference_price else "down",
            alert_no,
        )
        for *tick, price, reference_price, alert_no in brute_force_price_alerts(ticks)
        if alert_no
    ]


@pytest.mark.parametrize("name", STREAM_INPUT_TABLES)
def test_output_matches_reference_sql_after_out_of_order_batches_and_crash(
    spark, awkward_dir, tmp_path, name
):
    result_df = run_with_interruptions(
        spark, name, awkward_dir, tmp_path, STREAM_INPUT_TABLES[name]
    )
    assert_same_rows(result_df, run_sql(load_statement(name), awkward_dir))


def test_alerts_preserve_reference_prices_across_restarts(
    spark, awkward_dir, tmp_path, either_size
):
    streaming_tables = ["stored_prices"]
    sort_columns = ["ts", "uuid"]
    result_df = run_with_interruptions(
        spark,
        "stream_price_alerts",
        awkward_dir,
        tmp_path,
        streaming_tables,
        sort_columns,
    )
    assert_same_rows(result_df, expected_alerts(awkward_dir))


def test_closed_minutes_are_the_same_after_restarts(spark, awkward_dir, tmp_path):
    streaming_tables = ["stored_trades"]
    sort_columns = ["written_at", "ts"]
    result_df = run_with_interruptions(
        spark,
        "stream_closed_minutes",
        awkward_dir,
        tmp_path,
        streaming_tables,
        sort_columns,
    )
    assert_same_rows(result_df, catalog()["stream_closed_minutes"](spark, awkward_dir))


def test_large_backlog_respects_ordering_and_batch_limit_after_small_first_run(
    spark, sample_dir, tmp_path
):
    prices = pq.read_table(f"{sample_dir}/stored_prices.parquet").sort_by(
        [("ts", "ascending"), ("uuid", "ascending")]
    )
    with spark_options(spark, {limits.BATCH_BYTES_PER_TASK.option: 6000}):
        for batch in (prices[:10], prices[10:].sort_by("uuid")):
            land(tmp_path / "stored_prices.parquet", batch)
            alerts_df = catalog()["stream_price_alerts"](
                spark, str(tmp_path), str(tmp_path)
            )
    assert len(list((tmp_path / "table").iterdir())) > 2
    assert_same_rows(alerts_df, expected_alerts(sample_dir))


@pytest.mark.parametrize(
    ("summary", "query", "table"),
    [
        ("closed_minutes", "stream_closed_minutes", "stored_trades"),
        ("price_alerts", "stream_price_alerts", "stored_prices"),
        ("rate_log", "message_rate_log", "trade_messages"),
    ],
)
def test_summary_matches_query_with_one_interleaved_file_per_batch(
    spark, sample_dir, tmp_path, folder, summary, query, table
):
    rows = pq.read_table(f"{sample_dir}/{table}.parquet")
    for file_index in range(4):
        land(tmp_path / "parts", rows.take(list(range(file_index, rows.num_rows, 4))))
    source = SourceSettings(path=str(tmp_path / "parts"), max_files_per_batch=1)
    run_streams(spark, Settings(summary={summary: SummarySettings(source, folder.uri)}))
    expected_df = catalog()[query](spark, sample_dir)
    assert len((folder / "table").names()) == 4
    assert_same_rows((folder / "table").read(expected_df.schema), expected_df)


def test_dedup_removes_duplicates_across_restarts(spark, data_dir, tmp_path):
    output_rows = collect_rows(
        run_with_interruptions(spark, "stream_trade_dedup", data_dir, tmp_path, TOPICS)
    )
    input_sql = """
        SELECT sha256(payload), octet_length(payload), partition_no, offset_no, received_at
        FROM trade_messages WHERE octet_length(payload) > 0
    """
    input_rows = set(collect_rows(run_sql(input_sql, data_dir)))
    assert set(output_rows) <= input_rows
    assert sorted(digest for digest, *_ in output_rows) == sorted(
        {digest for digest, *_ in input_rows}
    )
