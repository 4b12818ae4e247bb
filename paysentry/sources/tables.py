"""Parquet tables that jobs read and write. Each table supports one writer at a time."""

from collections import deque
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysentry.functions.numbers import indicator
from paysentry.schemas import TEXT, build_schema
from paysentry.session import truncate_lineage, few_rows
from paysentry.sources.folders import Folder

BATCH = "batch"


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Materialize the DataFrame, adding a broadcast hint if it has at most `max_rows` rows."""
    collected_rows = few_rows(rows, max_rows)
    if collected_rows is None:
        return truncate_lineage(rows)
    return F.broadcast(
        create_local_dataframe(rows.sparkSession, collected_rows, rows.schema)
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns in `schema`, filling missing ones with nulls."""
    existing = set(rows.columns)
    missing = {
        f.name: F.lit(None).cast(f.dataType) for f in schema if f.name not in existing
    }
    return rows.withColumns(missing).to(schema)


def write_split(
    rows: DataFrame, condition: Column, true_dir: Folder, false_dir: Folder
) -> None:
    """Split rows between two directories by `condition`, in a single pass and without caching.

    Both directories must be on the same file system. An existing directory is left unchanged.
    """
    if true_dir.exists() and false_dir.exists():
        return
    staging_dir = true_dir.parent().hidden()
    rows.withColumn("side", indicator(condition)).write.partitionBy("side").parquet(
        staging_dir.path
    )
    for side, target in enumerate([false_dir, true_dir]):
        if not target.exists():
            target.parent().create()
            (staging_dir / f"side={side}").create().move_to(target)


class BatchTable:
    """An append-only table with atomic, idempotent batch writes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = build_schema(schema)
        self.folder = Folder(spark, path).create()
        self._partition_by = list(partition_by)

    def batch_folder(self, batch_key: str) -> Folder:
        """Return the directory for the given batch, which may not exist yet."""
        return self.folder / f"{BATCH}={batch_key}"

    def append(self, rows: DataFrame, batch_key: str) -> bool:
        """Append a batch. Returns False if a batch with this key already exists."""
        writer = conform_to_schema(rows, self.schema).write.partitionBy(
            *self._partition_by
        )
        return self.batch_folder(batch_key).publish(writer.parquet)

    def read(self) -> DataFrame:
        """Read all rows, including the `batch` key column."""
        read_schema = build_schema(self.schema, **{BATCH: TEXT})
        return self.spark.read.schema(read_schema).parquet(self.folder.path)

    def read_batch(self, batch_key: str) -> DataFrame:
        """Read the rows of a single batch."""
        df = self.spark.read.schema(self.schema).parquet(
            self.batch_folder(batch_key).path
        )
        return df.withColumn(BATCH, F.lit(batch_key))

    def read_stream(self) -> DataFrame:
        """Read the table as a stream. Micro-batches hold whole batches, preserving their order."""
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self.folder.path)


class SnapshotTable:
    """A table that is overwritten atomically, so readers never see a partial write.

    Each overwrite creates a new numbered version. An instance retains the last `keep` versions that
    it wrote, or all of them if `keep` is `None`. It never deletes versions written by others.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = 10):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._keep = keep
        self._written: deque[Folder] = deque()
        self._last_schema: dict[int, StructType] = {}

    def latest_version(self, before: int | None = None) -> int | None:
        """Return the highest version, optionally below `before`, or `None` if there is none."""
        versions = map(int, self.folder.labels("version"))
        return max((v for v in versions if before is None or v < before), default=None)

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Write `version` (by default the next) unless it already exists, then read it back."""
        version = self._next_version() if version is None else version
        folder = self._version_folder(version)
        if folder.publish(rows.write.parquet):
            self._written.append(folder)
            self._last_schema = {version: rows.schema}
        while self._keep is not None and len(self._written) > self._keep:
            self._written.popleft().discard()
        return self.read(version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest."""
        version = self.latest_version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"nothing has been saved in {self.folder.path}")
        path = self._version_folder(version).path
        return self.spark.read.load(path, "parquet", self._last_schema.get(version))

    def next_folder(self) -> Folder:
        """Return the next version's directory. Publishing it replaces the table's contents."""
        return self._version_folder(self._next_version())

    def _next_version(self) -> int:
        return (self.latest_version() or 0) + 1

    def _version_folder(self, version: int) -> Folder:
        return self.folder / f"version={version:010d}"
