"""Entry points for all reports, jobs, streams and models, each taking a Spark session and a data directory.

Input is read through ``sources.tables.Tables``. Queries that write take an ``output_dir``, which defaults to a
new directory under ``spark.checkpoint.dir``. Reuse the same directory to resume a stream or rerun a job.
Models and expiry jobs never overwrite existing output, so each run needs its own directory.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickweave.queries import jobs, models, reports, streams


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (streams, jobs, reports, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
