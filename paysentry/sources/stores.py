"""Transaction and alert stores: insert-only, date-partitioned tables with a unique key."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from math import ceil, log
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysentry.functions.fields import estimate_broadcast_bytes
from paysentry.functions.numbers import sum_or_zero
from paysentry.functions.times import as_utc, utc_now
from paysentry.operators.ordered import with_running_aggregates
from paysentry.operators.uniqueness import (
    ArrivalOrder,
    arrival_columns,
    first_arrivals,
    deduplicate_new_rows,
)
from paysentry.schemas import ALERT, LONG, TEXT, TIME, TRANSACTION, build_schema
from paysentry.session import cached, few_rows
from paysentry.sources.segments import Manifest, Segment, SegmentedTable
from paysentry.sources.tables import BATCH

RETENTION_SECONDS = 600
ROWS_PER_FILE = 2_000_000

# A size tier with this many segments is compacted before the next insert, excluding large segments.
_MERGED_AT_ONCE = 8
_LARGE_SEGMENT_ROWS = 8_000_000
# A batch with more keys than this scans the full key index instead of doing point lookups.
_MAX_LOOKUPS = 10_000
_REMEMBERED_BATCHES = 100


@dataclass(frozen=True)
class Insertion:
    """The rows inserted by one batch. `replayed` is True if an earlier attempt inserted them."""

    rows: DataFrame
    batch_key: str
    replayed: bool
    known_count: int | None = None

    def count(self) -> int:
        """Return the number of inserted rows, scanning them only if the count isn't known."""
        return self.rows.count() if self.known_count is None else self.known_count


class UniqueTable:
    """An insert-only table that keeps the first row received for each key.

    Files are partitioned by `event_date`, derived from `time_column`, and sorted by that column, so
    lookback queries read only what they need. Inserts are deduplicated against a narrow index of
    all stored keys. Small segments are compacted as they accumulate, so the segment count grows
    logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        time_column: str,
        retention_seconds: float = RETENTION_SECONDS,
    ):
        self.spark = spark
        self.schema = schema
        self._key = key
        self._time = time_column
        file_schema = build_schema(schema, **{BATCH: TEXT})
        self.segments = SegmentedTable(
            spark, path, file_schema, key, time_column, retention_seconds
        )

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read all rows, or those with a timestamp at or after `since`."""
        segments = self.segments.manifest().segments
        if since is None:
            return self.segments.read(segments).drop(BATCH)
        since = as_utc(since)
        df = self.segments.read(segments, since.date()).drop(BATCH)
        return df.filter(
            (F.col("event_date") >= since.date()) & (F.col(self._time) >= since)
        )

    def read_batch(self, batch_key: str) -> DataFrame:
        """Read the rows inserted by the given batch."""
        segments = self.segments.manifest().segments
        batch_segments = [s for s in segments if s.batch == batch_key]
        df = self.segments.read(batch_segments or [s for s in segments if not s.batch])
        return df.filter(F.col(BATCH) == batch_key).drop(BATCH)

    def keys(self) -> DataFrame:
        """Return all stored keys."""
        return self.segments.keys(self.segments.manifest().segments)

    def adopt(
        self, rows: DataFrame, batch_key: str | None = None, apart_by: Column | int = 0
    ) -> int:
        """Import rows from another table with unique keys and return the number of new rows.

        Each value of the integer expression `apart_by` is written to a separate segment.
        """
        before = self._with_small_merged()
        batch_key = batch_key or uuid4().hex
        if before.segments:
            rows = rows.join(self.keys(), self._key, "left_anti")
        ids = F.col("id") if "id" in self.schema.names else F.lit(0)
        stats = (
            rows.groupBy(F.lit(apart_by).cast("long"))
            .agg(F.count("*"), F.max(ids))
            .collect()
        )
        counts = {partition_id: count for partition_id, count, _ in stats}
        if counts:
            rows = rows.withColumn(BATCH, F.lit(batch_key))
            segments = [
                *before.segments,
                *self.segments.write(rows, counts, batch_key, apart_by),
            ]
            last_id = max(before.last_id, *(max_id or 0 for *_, max_id in stats))
            self.segments.commit(before, segments=segments, last_id=last_id)
        return sum(counts.values())

    def insert(
        self, rows: DataFrame, arrival: ArrivalOrder, batch_key: str | None = None
    ) -> Insertion:
        """Insert the first row for each new key, ordered by the `arrival` column or columns.

        Replaying a recent `batch_key` is idempotent and returns the rows originally inserted.
        """
        batch_key = batch_key or uuid4().hex
        if batch_key in self.segments.manifest().batches:
            return Insertion(self.read_batch(batch_key), batch_key, replayed=True)
        before = self._with_small_merged()
        new_segments = []
        with cached(self._unstored(rows, arrival, before)) as new_df:
            if count := new_df.count():
                batch_df = self._stamp(new_df, arrival, count, before.last_id)
                batch_df = batch_df.withColumn(BATCH, F.lit(batch_key))
                new_segments = self.segments.write(
                    batch_df, {0: count}, batch_key, keys_from=new_df
                )
        self.segments.commit(
            before,
            segments=[*before.segments, *new_segments],
            last_id=before.last_id + count,
            batches=[*before.batches, batch_key][-_REMEMBERED_BATCHES:],
        )
        inserted_df = self.segments.read(new_segments).drop(BATCH)
        return Insertion(inserted_df, batch_key, replayed=False, known_count=count)

    def compact(self, check: Callable[[DataFrame], object] | None = None) -> None:
        """Compact the table in place into a few large files. The change is atomic for readers.

        `check` validates the rewritten rows before the commit; if it raises, the table is unchanged.
        """
        before = self.segments.manifest()
        if len(before.segments) > 1 or any(
            segment.batch for segment in before.segments
        ):
            self._merge(before, before.segments, check)

    def _stamp(
        self, new_df: DataFrame, arrival: ArrivalOrder, count: int, last_id: int
    ) -> DataFrame:
        """Add the table's generated columns, if any."""
        return new_df

    def _unstored(
        self, rows: DataFrame, arrival: ArrivalOrder, manifest: Manifest
    ) -> DataFrame:
        if not manifest.segments:
            return first_arrivals(rows, self._key, arrival)
        count, key_bytes = rows.agg(
            F.count("*"), sum_or_zero(estimate_broadcast_bytes(self._key))
        ).first()
        if not count:
            return rows
        digests_df = rows.select(F.xxhash64(self._key))
        digest_rows = (
            few_rows(digests_df, _MAX_LOOKUPS) if count <= _MAX_LOOKUPS else None
        )
        digests = digest_rows and sorted({digest for (digest,) in digest_rows})
        existing_keys_df = self.segments.keys(manifest.segments, digests)
        return deduplicate_new_rows(
            rows, existing_keys_df, self._key, arrival, key_bytes
        )

    def _with_small_merged(self) -> Manifest:
        manifest = self.segments.manifest()
        tiers = defaultdict(list)
        for segment in manifest.segments:
            if segment.row_count < _LARGE_SEGMENT_ROWS:
                tiers[int(log(segment.row_count, _MERGED_AT_ONCE))].append(segment)
        to_compact = [
            s for tier in tiers.values() if len(tier) >= _MERGED_AT_ONCE for s in tier
        ]
        return self._merge(manifest, to_compact) if to_compact else manifest

    def _merge(
        self,
        before: Manifest,
        old_segments: Sequence[Segment],
        check: Callable[[DataFrame], object] | None = None,
    ) -> Manifest:
        count = sum(s.row_count for s in old_segments)
        old_names = {s.name for s in old_segments}
        num_files = ceil(count / ROWS_PER_FILE)
        df = self.segments.read(old_segments).repartitionByRange(
            num_files, self._time, self._key
        )
        (merged,) = self.segments.write(df, {0: count}, batch=None, indexed=False)
        try:
            if check:
                check(self.segments.read([merged]).drop(BATCH))
            self.segments.index(merged)
        except Exception:
            self.segments.discard([merged])
            raise
        remaining = [
            segment for segment in before.segments if segment.name not in old_names
        ]
        return self.segments.commit(before, segments=[merged, *remaining])


class Store(UniqueTable):
    """Scored payments, unique on `transaction_id`.

    Inserted rows get a sequential `id` in arrival order and a `created_at` insertion timestamp.
    `message_id` identifies a row's source message, if any.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: StructType,
        clock: Callable[[], datetime] = utc_now,
        retention_seconds: float = RETENTION_SECONDS,
    ):
        schema = build_schema(fields, id=LONG, created_at=TIME, message_id=LONG)
        super().__init__(
            spark, path, schema, "transaction_id", "event_time", retention_seconds
        )
        self.fields = fields.names
        self._clock = clock

    def accepts(self) -> Column:
        """Return an always-true predicate, since this store accepts any row."""
        return F.lit(True)

    def last_id(self) -> int:
        """Return the id high-water mark: at or above all stored ids, and below all future ones."""
        return self.segments.manifest().last_id

    def _stamp(
        self, new_df: DataFrame, arrival: ArrivalOrder, count: int, last_id: int
    ) -> DataFrame:
        order_by = arrival_columns(arrival)
        ranked_df = with_running_aggregates(
            new_df, order_by, sums={"_rank": F.lit(1)}, row_count=count
        )
        generated_columns = {
            "id": F.col("_rank") + last_id,
            "created_at": F.lit(as_utc(self._clock())),
        }
        return ranked_df.withColumns(generated_columns)


def transaction_store(
    spark: SparkSession, path: str, clock: Callable[[], datetime] = utc_now
) -> Store:
    """Return the store for all scored payments."""
    return Store(spark, path, TRANSACTION, clock)


def alert_store(
    spark: SparkSession, path: str, clock: Callable[[], datetime] = utc_now
) -> Store:
    """Return the alert store, which accepts rows regardless of their fraud flag."""
    return Store(spark, path, ALERT, clock)
