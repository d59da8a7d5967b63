"""Size thresholds at which jobs switch to their execution strategy for large data.

Each can be set through the Spark configuration. They control how work is partitioned and never affect query results.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    option: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.option, str(self.default)))


# Maximum on-disk size for broadcasting a per-key summary. Larger summaries use a salted join.
MAX_BROADCAST_BYTES = Limit("spark.tickweave.maxBroadcastBytes", 16 * 2**20)

# Minimum rows per slice when splitting a key's time series.
MIN_SLICE_ROWS = Limit("spark.tickweave.minSliceRows", 20_000)

# A graph is contracted with joins until at most this many edges remain, then processed in a single task.
MAX_LINKS_PER_TASK = Limit("spark.tickweave.maxLinksPerTask", 100_000)

# Approximate number of candidate ticks a task scans for a high-volume coin before passing its anchor to the next task.
MAX_CANDIDATES_PER_TASK = Limit("spark.tickweave.maxCandidatesPerTask", 1_000_000)

# Bytes read per task in each micro-batch while a stream catches up on a backlog of landed files.
BATCH_BYTES_PER_TASK = Limit("spark.tickweave.batchBytesPerTask", 64 * 2**20)
