"""Read and parse the daily market CSV files, which are named by date and have eight positional fields."""

import re
from collections.abc import Collection
from contextlib import suppress
from datetime import date
from functools import reduce
from itertools import chain, repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_csv,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    struct,
    substr,
    to_json,
    transform,
    trim,
    when,
    year,
)

from tickweave.folders import Location
from tickweave.functions import ColumnOrName, as_column, column_named
from tickweave.functions.keys import deterministic_uuid
from tickweave.functions.numbers import parse_number
from tickweave.schemas import MARKET_FIELDS, MARKET_NUMERIC_FIELDS

# Fields containing commas or quotes are double-quoted, with embedded quotes doubled. Whitespace is preserved.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Numeric fields are read as strings and cast later, so a malformed value affects only its own field.
CSV_SCHEMA = ", ".join(f"{name} string" for name in MARKET_FIELDS)

_FILE_NAME_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})_markets\.csv"


def file_name_for(day: date) -> str:
    return f"{day.isoformat()}_markets.csv"


def parse_snapshot_date(file_name: ColumnOrName) -> Column:
    """Parse the snapshot date from a file name. Return null for non-matching names and invalid dates."""
    day = regexp_extract(file_name, rf"{_FILE_NAME_PATTERN}\z", 1).try_cast("date")
    return when(year(day) > 0, day)


def is_blank(line: ColumnOrName) -> Column:
    return trim(line) == ""


def split_line(line: ColumnOrName) -> Column:
    """Parse the first eight fields of a CSV line into a struct of strings. Empty and missing fields are null."""
    return from_csv(as_column(line), CSV_SCHEMA, CSV_OPTIONS)


def split_all_fields(line: ColumnOrName) -> Column:
    """Split a CSV line with any number of fields into an array of strings. Empty fields are null."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(
            ~field.isin("", '""'), when(field.like('"%"'), unescaped).otherwise(field)
        )

    return transform(
        regexp_extract_all(concat(line, lit(",")), lit('("(?:[^"]++|"")*+"|[^,]*+),')),
        unquote,
    )


def field_count(line: ColumnOrName) -> Column:
    """Count the fields in a CSV line as the number of unquoted commas plus one."""
    return length(regexp_replace(line, '"[^"]*+"?|[^,"]++', "")) + 1


def parse_market_lines(
    lines: DataFrame, dates: Collection[date] | None = None
) -> DataFrame:
    """Parse raw file lines into typed market rows, optionally filtered to ``dates``.

    Headers, blank lines and files without a dated name are skipped. Each row keeps its file name and line number.
    """
    dated_lines = lines.withColumn("snapshot_date", parse_snapshot_date("file_name"))
    date_filter = (
        dated_lines.snapshot_date.isNotNull()
        if dates is None
        else dated_lines.snapshot_date.isin(list(dates))
    )
    rows = dated_lines.filter(
        date_filter & (col("line_no") != 1) & ~is_blank("line_text")
    ).select(
        "file_name",
        "line_no",
        "created_at",
        "snapshot_date",
        deterministic_uuid("line_no", "file_name").alias("uuid"),
        inline(array(split_line("line_text"))),
    )
    return _cast_market_fields(rows)


def find_market_files(
    folder: Location, dates: Collection[date] | None = None
) -> dict[date, Location]:
    """Return the dated CSV files, or directories of CSV part files, directly under ``folder``, keyed by date."""
    files_by_date = {}
    for name in folder.names():
        if match := re.fullmatch(_FILE_NAME_PATTERN, name):
            with suppress(ValueError):
                files_by_date[date.fromisoformat(match[1])] = folder / name
    return {
        day: file
        for day, file in files_by_date.items()
        if dates is None or day in dates
    }


def read_market_files(
    files: Collection[Location], infer_schema: bool = False
) -> DataFrame:
    """Read typed market rows from one or more dated CSV files, mapping columns by position rather than header.

    With ``infer_schema``, inferred types replace the declared ones, at the cost of an extra pass over the data.
    Each row's ID is derived from its snapshot date, its values and its index among identical rows.

    Standalone files are read line by line, skipping blank lines, so Spark can split them across tasks. Directories
    are already split into part files, so they are read in multiline mode, which allows line breaks in quoted fields.
    """
    single_files = [file for file in files if file.is_file()]
    files_by_multiline = {
        False: single_files,
        True: [file for file in files if file not in single_files],
    }
    dfs = (
        _read_csv(group, multiline, infer_schema)
        for multiline, group in files_by_multiline.items()
        if group
    )
    row_counts = (
        reduce(DataFrame.union, dfs).groupBy("snapshot_date", *MARKET_FIELDS).count()
    )
    uuid = deterministic_uuid(
        "snapshot_date", "repeat", to_json(struct(*MARKET_FIELDS))
    )
    rows = row_counts.withColumn(
        "repeat", explode(sequence(lit(1), "count"))
    ).withColumn("uuid", uuid)
    return (_with_snapshot_timestamp if infer_schema else _cast_market_fields)(
        rows.drop("count", "repeat")
    )


def _read_csv(files: list[Location], multiline: bool, infer_schema: bool) -> DataFrame:
    reader = files[0].spark.read.options(
        header=True, multiLine=multiline, inferSchema=infer_schema, **CSV_OPTIONS
    )
    rows = reader.csv(
        [file.uri for file in files], schema=None if infer_schema else CSV_SCHEMA
    )
    padded_columns = chain(
        map(column_named, rows.columns), repeat(lit(None).cast("string"))
    )
    file_name = regexp_extract("_metadata.file_path", rf".*({_FILE_NAME_PATTERN})", 1)
    fields = (field.alias(name) for name, field in zip(MARKET_FIELDS, padded_columns))
    return rows.select(*fields, parse_snapshot_date(file_name).alias("snapshot_date"))


def _cast_market_fields(rows: DataFrame) -> DataFrame:
    return _with_snapshot_timestamp(
        rows.withColumns(
            {name: parse_number(name, "float") for name in MARKET_NUMERIC_FIELDS}
        )
    )


def _with_snapshot_timestamp(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ts", col("snapshot_date").cast("timestamp_ntz"))
