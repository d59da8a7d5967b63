"""Paths on any Spark-accessible file system, and temporary storage in the cluster's shared folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import StructType

from tickweave.limits import MAX_BROADCAST_BYTES

# Aggregate pushdown requires the DataSource V2 Parquet reader, which can only be selected through session config.
_FOOTER_OPTIONS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


@dataclass(frozen=True)
class Location:
    """A file or folder, addressed by a path or URI such as ``s3a://bucket/trades``."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def size_bytes(self) -> int:
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def file_count(self) -> int:
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getFileCount()

    def touch(self) -> None:
        """Create an empty marker file and its parent folders. An existing file is left unchanged."""
        file_system, path = self._resolve()
        file_system.createNewFile(path)

    def read(
        self, schema: StructType | str, subfolders: list[str] | None = None
    ) -> DataFrame:
        """Read Parquet data from this location, or only from ``subfolders``. Missing paths are treated as empty."""
        read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        locations = (
            [self] if subfolders is None else [self / name for name in subfolders]
        )
        existing_uris = [location.uri for location in locations if location.exists()]
        if not existing_uris:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in read_schema
            ]
            return self.spark.range(1).select(*null_columns).limit(0)
        reader = self.spark.read.schema(read_schema).option(
            "recursiveFileLookup", subfolders is not None
        )
        return reader.parquet(*existing_uris).select(*read_schema.names)

    def by_footers(self) -> Location:
        """Return this location in a cloned session that pushes simple count, min and max down to Parquet footers.

        Spark looks up min/max statistics by column position, so call ``read`` with the files' full schema.
        """
        session = self.spark.newSession()
        for key, value in (
            self.spark.conf.getAll | _FOOTER_OPTIONS
        ).items() - session.conf.getAll.items():
            session.conf.set(key, value)
        return Location(session, self.uri)

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new Parquet table and read it back. Fails if the location already exists."""
        df.write.parquet(self.uri)
        return self.spark.read.schema(df.schema).parquet(self.uri)

    def save_lookup(self, df: DataFrame) -> DataFrame:
        """Save a lookup table, adding a broadcast hint only if its size on disk is within the broadcast limit."""
        saved_df = self.save(df)
        return (
            broadcast(saved_df)
            if self.size_bytes() <= MAX_BROADCAST_BYTES.of(self.spark)
            else saved_df
        )

    def qualified(self) -> str:
        """Return the fully qualified URI, using Spark's default scheme if the path has none."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tickweave-"))
    return Location(spark, context.getCheckpointDir())


def new_temp_location(spark: SparkSession, prefix: str) -> Location:
    """Return a unique, unused location in the shared folder."""
    return get_shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, to truncate its lineage and survive executor loss."""
    return new_temp_location(df.sparkSession, prefix).save(df)


def resolve_output_folder(
    spark: SparkSession, output_path: str | None, prefix: str
) -> Location:
    """Return the location of ``output_path`` if given, otherwise a new location in the shared folder."""
    return (
        Location(spark, output_path)
        if output_path
        else new_temp_location(spark, prefix)
    )


class Workspace:
    """A temporary folder for a job's intermediate tables, under the shared folder by default. Deleted on exit."""

    def __init__(
        self, spark: SparkSession, prefix: str, parent: Location | None = None
    ):
        self._folder = (
            Location(spark, (parent or get_shared_folder(spark)).uri)
            / f"{prefix}-{uuid.uuid4().hex}"
        )

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info) -> None:
        _delete(self._folder)

    def new_location(self) -> Location:
        return self._folder / uuid.uuid4().hex

    def save(self, df: DataFrame) -> DataFrame:
        return self.new_location().save(df)

    def save_lookup(self, df: DataFrame) -> DataFrame:
        return self.new_location().save_lookup(df)


class OwnedFolderTracker:
    """Tracks the folders that a table's single writer has created since startup. It may delete only these."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    @contextmanager
    def making_in(self, *parents: Location, ending: str = "") -> Iterator[None]:
        """Track the entries created in ``parents`` during the block whose names end with ``ending``."""
        listings = [(parent, set(parent.names())) for parent in parents]
        yield
        for parent, before in listings:
            self._made.update(
                [
                    (parent / name).uri
                    for name in set(parent.names()) - before
                    if name.endswith(ending)
                ]
            )

    def remove(self, folder: Location) -> bool:
        """Delete the tracked paths at or under ``folder``. Return True if ``folder`` no longer exists."""
        for uri in [
            uri for uri in self._made.copy() if f"{uri}/".startswith(f"{folder.uri}/")
        ]:
            _delete(Location(folder.spark, uri))
            self._made.remove(uri)
        return not folder.exists()


def _delete(folder: Location) -> None:
    file_system, path = folder._resolve()
    file_system.delete(path, True)
