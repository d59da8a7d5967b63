"""Deterministic row ids and join key conditions."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, isnotnull, sha2, substring

from tickweave.functions import ColumnOrName

# Start and length of the five groups of a UUID within 32 hex digits.
_UUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))


def deterministic_uuid(*columns: ColumnOrName) -> Column:
    """Hash ``columns`` into a UUID-formatted id, so a replayed row always gets the same id.

    No column may be null, and only the last may contain ``|``.
    """
    digest = sha2(concat_ws("|", *columns), 256)
    return concat_ws(
        "-", *(substring(digest, start, length) for start, length in _UUID_GROUPS)
    )


def all_not_null(columns: Sequence[str]) -> Column:
    return reduce(operator.and_, map(isnotnull, columns))


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Sequence[str]
) -> Column:
    """Build a null-safe condition for joining two aliased DataFrames on ``join_keys``."""
    conditions = (
        col(f"{left_alias}.{key}").eqNullSafe(col(f"{right_alias}.{key}"))
        for key in join_keys
    )
    return reduce(operator.and_, conditions)
