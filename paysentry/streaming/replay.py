"""Replay a recorded table to streaming jobs in its original order."""

from collections.abc import Sequence
from math import ceil
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysentry.functions.literals import typed_literal
from paysentry.sources.tables import BatchTable, conform_to_schema

# Target maximum number of rows per replayed batch. Unlimited if unset.
BATCH_ROWS_SETTING = "spark.paysentry.replay.maxBatchRows"
MAX_BATCHES = 1_000

# Each batch gets one file per core for parallel reads, unless files would fall below this size.
_MIN_FILE_ROWS = 4_000


class Replay:
    """Splits a table into consecutive batches and delivers them to a `BatchTable` one at a time.

    Rows are written once, without a shuffle, and rows with the same integer `order` value share a
    batch. `batches` sets the target batch count, which is increased if batches would exceed the
    session's `BATCH_ROWS_SETTING`.
    """

    def __init__(
        self, rows: DataFrame, order: Column | str, target: BatchTable, batches: int = 2
    ):
        order = F.col(order) if isinstance(order, str) else order
        self._target = target
        self._id = uuid4().hex
        self._staged = target.folder.hidden()
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        max_batch_rows = float(rows.sparkSession.conf.get(BATCH_ROWS_SETTING, "inf"))
        row_count, boundaries = _compute_count_and_boundaries(
            rows, order, batches, max_batch_rows
        )
        file_count = (len(boundaries) + 1) * parallelism
        writer = (
            conform_to_schema(rows, target.schema)
            .withColumn("part", _bucket_index(order, boundaries))
            .write
        )
        writer.option(
            "maxRecordsPerFile", max(_MIN_FILE_ROWS, ceil(row_count / file_count))
        )
        writer.partitionBy("part").parquet(self._staged.path)
        self._parts = sorted(map(int, self._staged.labels("part")))
        if not self._parts:
            target.append(rows, self._id)

    def __len__(self) -> int:
        """Return the number of undelivered batches."""
        return len(self._parts)

    def deliver(self, batches: int = 1) -> bool:
        """Move the next staged batches into the target table and return whether any were moved."""
        next_parts, self._parts = self._parts[:batches], self._parts[batches:]
        for part in next_parts:
            (self._staged / f"part={part}").move_to(
                self._target.batch_folder(f"{self._id}-{part}")
            )
        return bool(next_parts)


def run_replays(replays: Sequence[Replay], queries: Sequence[StreamingQuery]) -> None:
    """Deliver all batches, waiting for the queries (upstream first) to process each in turn."""
    for _ in range(max([1, *map(len, replays)])):
        for replay in replays:
            replay.deliver()
        for query in queries:
            query.processAllAvailable()


def _compute_count_and_boundaries(
    rows: DataFrame, order: Column, batches: int, max_batch_rows: float
) -> tuple[int, list[int]]:
    """Compute the row count and batch boundaries (approximate quantiles of `order`) in one pass."""
    probabilities = typed_literal(
        [step / MAX_BATCHES for step in range(MAX_BATCHES)], "array<double>"
    )
    quantiles = F.percentile_approx(order, probabilities, 2 * MAX_BATCHES)
    row_count, values = rows.agg(F.count("*"), quantiles).first()
    if not row_count:
        return 0, []
    batches = min(max(batches, ceil(row_count / max_batch_rows)), MAX_BATCHES)
    return row_count, sorted(
        {values[i * MAX_BATCHES // batches] for i in range(1, batches)}
    )


def _bucket_index(value: Column, boundaries: Sequence[int], offset: int = 0) -> Column:
    """Return the number of boundaries below `value`, using binary search."""
    if not boundaries:
        return F.lit(offset)
    mid = len(boundaries) // 2
    upper_bucket = _bucket_index(value, boundaries[mid + 1 :], offset + mid + 1)
    return F.when(
        value <= boundaries[mid], _bucket_index(value, boundaries[:mid], offset)
    ).otherwise(upper_bucket)
