"""Scoped caching for DataFrames reused across multiple actions."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is preserved for recomputation after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
