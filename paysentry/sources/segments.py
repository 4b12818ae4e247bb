"""An insert-only table stored as Parquet segments and tracked by a versioned manifest.

    rows/segment=<name>/event_date=<date>/    data files, sorted by time
    keys/segment=<name>/bucket=<number>/      key index, bucketed and sorted by hash
    manifest/version=<number>/                list of active segments

Segments are immutable. Each batch adds one, and compaction replaces several with one. Both commit
when the next manifest is renamed into place. Readers open only the segments in the manifest, so
failed writes are never visible and reads don't have to list the table's full history.
"""

import json
import time
from collections import deque
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from paysentry.functions.times import utc_date
from paysentry.schemas import LONG, build_schema
from paysentry.session import side_by_side
from paysentry.sources.folders import Folder
from paysentry.sources.tables import BATCH, conform_to_schema, create_local_dataframe

KEYS_PER_BUCKET = 1 << 20

_KEPT_MANIFESTS = 10
_PART = "_part"


@dataclass(frozen=True)
class Segment:
    """Metadata for rows written together by one `batch`, or by compaction if `batch` is `None`."""

    name: str
    row_count: int
    dates: Sequence[str]
    bucket_bits: int
    batch: str | None


@dataclass(frozen=True)
class Manifest:
    """A table snapshot: its active segments, highest id and most recent batch keys."""

    version: int = 0
    segments: Sequence[Segment] = ()
    last_id: int = 0
    batches: Sequence[str] = ()


class SegmentedTable:
    """A table of segments stored under `path`. Supports one writer at a time.

    Replaced segments written by this instance are deleted after `retention_seconds`, which gives
    in-flight reads time to finish. Other segments are never deleted; use `unlisted` to find the
    orphaned ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        time_column: str,
        retention_seconds: float,
    ):
        self._spark = spark
        self._folder = Folder(spark, path).create()
        self._schema = schema
        self._key, self._time = key, time_column
        self._retention = retention_seconds
        self._manifest = Manifest()
        self._own_manifests: deque[Folder] = deque()
        self._own_folders: dict[str, list[Folder]] = {}
        self._retired: deque[tuple[float, Sequence[Segment]]] = deque()

    def manifest(self) -> Manifest:
        """Return the latest committed manifest."""
        version = max(
            map(int, (self._folder / "manifest").labels("version")), default=0
        )
        if not version and self._folder.labels(BATCH):
            raise ValueError(
                f"{self._folder.path} holds plain batches; adopt them in a new store"
            )
        if version != self._manifest.version:
            fields = json.loads(
                self._manifest_folder(version).read_text("manifest.json")
            )
            segments = [Segment(**segment) for segment in fields.pop("segments")]
            self._manifest = Manifest(segments=segments, **fields)
        return self._manifest

    def commit(self, before: Manifest, **changes: object) -> Manifest:
        """Make the changed manifest current, unless another writer has got in since `before`."""
        after = replace(before, version=before.version + 1, **changes)
        folder = self._manifest_folder(after.version)
        manifest_json = json.dumps(asdict(after))
        if self.manifest().version != before.version or not folder.publish(
            lambda path: Folder(self._spark, path).write_text(
                "manifest.json", manifest_json
            )
        ):
            raise OSError(f"another writer has changed {self._folder.path}")
        self._manifest = after
        self._own_manifests.append(folder)
        if len(self._own_manifests) > _KEPT_MANIFESTS:
            self._own_manifests.popleft().discard()
        active_names = {segment.name for segment in after.segments}
        if replaced := [
            segment for segment in before.segments if segment.name not in active_names
        ]:
            self._retired.append((time.monotonic() + self._retention, replaced))
        while self._retired and self._retired[0][0] <= time.monotonic():
            self.discard(self._retired.popleft()[1])
        return after

    def write(
        self,
        rows: DataFrame,
        row_counts: dict[int, int],
        batch: str | None,
        partition: Column | int = 0,
        *,
        indexed: bool = True,
        keys_from: DataFrame | None = None,
    ) -> list[Segment]:
        """Write one segment per integer `partition` value in `row_counts`, in a single pass.

        If `indexed` is False, call `index` on each segment before committing it. `keys_from` is an
        optional, cheaper source for the keys and partition values of `rows`.
        """
        bits = max(0, (max(row_counts.values()) - 1) // KEYS_PER_BUCKET).bit_length()
        partition = F.lit(partition).cast("long")
        df = conform_to_schema(
            rows.withColumn(_PART, partition),
            build_schema(self._schema, **{_PART: LONG}),
        )
        df = df.withColumn("event_date", utc_date(self._time))
        writers = {"rows": _partitioned_writer(df, "event_date", self._time)}
        if indexed:
            writers["keys"] = self._key_writer(
                rows if keys_from is None else keys_from, partition, bits
            )
        segment_names = {
            partition_id: uuid4().hex for partition_id in sorted(row_counts)
        }
        self._publish(writers, segment_names)
        segments = []
        for partition_id, name in segment_names.items():
            dates = (self._folder / f"rows/segment={name}").labels("event_date")
            segments.append(Segment(name, row_counts[partition_id], dates, bits, batch))
        return segments

    def index(self, segment: Segment) -> None:
        """Build a segment's key index from its data files to avoid recomputing its rows."""
        writer = self._key_writer(self.read([segment]), F.lit(0), segment.bucket_bits)
        self._publish({"keys": writer}, {0: segment.name})

    def read(self, segments: Iterable[Segment], since: date | None = None) -> DataFrame:
        """Read segments with their `event_date` column, pruning partitions before `since`."""
        paths = []
        for segment in segments:
            days = [
                day
                for day in segment.dates
                if since is None or day >= since.isoformat()
            ]
            subdirs = (
                [""]
                if len(days) == len(segment.dates)
                else [f"/event_date={d}" for d in days]
            )
            paths += [f"segment={segment.name}{subdir}" for subdir in subdirs]
        return self._read(
            "rows", paths, build_schema(self._schema, event_date=DateType())
        )

    def keys(
        self, segments: Iterable[Segment], digests: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the segments' keys, optionally filtering by `digests` and pruning other buckets."""
        schema = build_schema(
            **{self._key: self._schema[self._key].dataType}, digest=LONG
        )
        paths = []
        for segment in segments:
            prefix = f"segment={segment.name}"
            if digests is None or not segment.bucket_bits:
                paths.append(prefix)
            else:
                bucket_paths = {
                    f"{prefix}/bucket={d % (1 << segment.bucket_bits)}" for d in digests
                }
                paths += [
                    path
                    for path in bucket_paths
                    if (self._folder / f"keys/{path}").exists()
                ]
        keys_df = self._read("keys", paths, schema)
        if digests is not None:
            keys_df = keys_df.filter(
                f"digest IN ({', '.join(f'{digest}L' for digest in digests)})"
            )
        return keys_df.select(self._key)

    def discard(self, segments: Iterable[Segment]) -> None:
        """Delete the given segments, skipping any that this instance didn't write."""
        for segment in segments:
            for folder in self._own_folders.pop(segment.name, ()):
                folder.discard()

    def unlisted(self) -> list[str]:
        """Return the paths of orphaned segments, which were replaced or never committed."""
        active_names = {segment.name for segment in self.manifest().segments}
        return [
            f"{self._folder.path}/{kind}/segment={name}"
            for kind in ("rows", "keys")
            for name in (self._folder / kind).labels("segment")
            if name not in active_names
        ]

    def _key_writer(
        self, rows: DataFrame, partition: Column, bits: int
    ) -> DataFrameWriter:
        keys_df = rows.select(
            partition.alias(_PART), F.xxhash64(self._key).alias("digest"), self._key
        )
        keys_df = keys_df.withColumn("bucket", F.pmod("digest", F.lit(1 << bits)))
        return _partitioned_writer(
            keys_df.repartition(_PART, "bucket"), "bucket", "digest"
        )

    def _publish(
        self, writers: dict[str, DataFrameWriter], segment_names: dict[int, str]
    ) -> None:
        """Write to a staging directory, then move each partition to its segment's directory."""
        staging_dir = self._folder.hidden().create()
        writes = [
            partial(writer.parquet, (staging_dir / kind).path)
            for kind, writer in writers.items()
        ]
        try:
            side_by_side(self._spark, writes)
            for kind in writers:
                (self._folder / kind).create()
                for partition_id, name in segment_names.items():
                    folder = self._folder / f"{kind}/segment={name}"
                    (staging_dir / f"{kind}/{_PART}={partition_id}").move_to(folder)
                    self._own_folders.setdefault(name, []).append(folder)
        finally:
            staging_dir.discard()

    def _read(self, kind: str, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_local_dataframe(self._spark, [], schema)
        base_path = f"{self._folder.path}/{kind}"
        reader = self._spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{path}" for path in paths)).select(
            *schema.names
        )

    def _manifest_folder(self, version: int) -> Folder:
        return self._folder / f"manifest/version={version:010d}"


def _partitioned_writer(
    rows: DataFrame, partition_by: str, sort_by: str
) -> DataFrameWriter:
    return rows.sortWithinPartitions(_PART, partition_by, sort_by).write.partitionBy(
        _PART, partition_by
    )
