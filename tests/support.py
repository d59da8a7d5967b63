"""Helpers for building small test tables and comparing results."""

import json
import math
import os
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickweave import schemas
from tickweave.functions.clock import EPOCH, MILLISECOND

START = datetime(2024, 3, 10, 1, 0)


def timestamp_at(seconds: float) -> datetime:
    """Return ``START`` plus ``seconds``. ``START`` is one hour before a DST gap in the test session's time zone."""
    return START + timedelta(seconds=seconds)


def create_arrow_table(rows: Iterable[Sequence | Mapping], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def with_row_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Pass rows through unchanged, incrementing ``counter`` each time a row is computed."""

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def make_trade(trade_id: int, seconds: float, **overrides) -> dict:
    """Build a valid stored trade record, written one second after its event time."""
    defaults = {
        "uuid": f"t{trade_id:06d}",
        "exchange": "north",
        "base": "alpha",
        "quote": "usd",
        "direction": "buy",
        "price": 10.0,
        "volume": 1.0,
        "ts": timestamp_at(seconds),
        "price_usd": 10.0,
        "written_at": timestamp_at(seconds + 1),
    }
    return {**defaults, **overrides}


def make_trade_message(offset: int, seconds: float = 0, **overrides) -> tuple:
    """Build a valid message for partition 0 of the trade topic, received at the trade's event time."""
    fields = {
        name: make_trade(offset, seconds)[name]
        for name in schemas.TRADE_DEDUP_KEY
        if name != "ts"
    }
    payload = {
        **fields,
        "timestamp": (timestamp_at(seconds) - EPOCH) // MILLISECOND,
        "priceUsd": 10.0,
        **overrides,
    }
    return 0, offset, timestamp_at(seconds), json.dumps(payload).encode()


@contextmanager
def spark_options(spark: SparkSession, options: Mapping[str, object]) -> Iterator[None]:
    """Temporarily set Spark config options. They are unset on exit, so they must not already be set."""
    for name, value in options.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name in options:
            spark.conf.unset(name)


def write_tables(folder: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write every table to ``folder`` as Parquet and return the folder path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def land(folder: Path, table: pa.Table) -> None:
    """Write a Parquet file to a streaming source directory with a later mtime than any existing file."""
    folder.mkdir(parents=True, exist_ok=True)
    existing_mtimes = [path.stat().st_mtime for path in folder.iterdir()]
    path = folder / f"{len(existing_mtimes):04d}.parquet"
    pq.write_table(table, path)
    mtime = max(existing_mtimes, default=time.time() - 1000) + 1
    os.utime(path, (mtime, mtime))


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match as multisets, allowing for floating-point error caused by summation order."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"\n   got {got}\nwanted {wanted}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_reprs,
        [f"{value:.6e}" for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-13) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
