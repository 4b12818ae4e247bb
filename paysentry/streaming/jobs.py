"""Shared streaming job infrastructure: checkpointing, batch keys and cross-batch state."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paysentry.session import cached
from paysentry.settings import TRIGGER_SECONDS
from paysentry.sources.folders import Folder
from paysentry.sources.tables import SnapshotTable

_COALESCE_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


@dataclass(frozen=True)
class Batch:
    """A micro-batch whose `key` is stable across replays and unique across jobs."""

    rows: DataFrame
    number: int
    key: str


class StreamJob(ABC):
    """Base class for jobs that process a stream in micro-batches and checkpoint to a directory.

    A failed batch stops the job. On restart that batch is replayed, but committed batches are not.
    Writes are idempotent per batch key, so the replay only writes the missing output.
    """

    def __init__(self, spark: SparkSession, progress_folder: str):
        self.spark = spark
        self.progress = Folder(spark, progress_folder)
        self.job_id = self.progress.pinned("job", lambda: uuid4().hex[:16])

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def process(self, batch: Batch) -> None:
        """Process one micro-batch. Its rows are cached, so the source is read and decoded once."""

    def start(self, trigger_seconds: float | None = TRIGGER_SECONDS) -> StreamingQuery:
        """Trigger a batch every `trigger_seconds`; with `None`, process available data and stop."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batches run in a separate session. Coalesce cached plans there to avoid small files.
            batch_df.sparkSession.conf.set(_COALESCE_CACHED_PLANS, "true")
            with cached(batch_df):
                self.process(
                    Batch(batch_df, batch_id, f"{self.job_id}-{batch_id:010d}")
                )

        writer = self.stream().writeStream.foreachBatch(process_batch)
        if trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{round(trigger_seconds * 1000)} milliseconds"
            )
        return writer.option(
            "checkpointLocation", f"{self.progress.path}/checkpoint"
        ).start()

    def catch_up(self) -> None:
        """Process all available data and stop, raising if a batch fails."""
        self.start(trigger_seconds=None).awaitTermination()


class BatchStateTable:
    """State carried between micro-batches, stored alongside the job's checkpoint.

    Unlike Spark's per-key state store, this is a regular table, so rows for a hot key can be
    processed in parallel. A replayed batch reads the same state as its first attempt.
    """

    def __init__(self, progress: Folder):
        self._table = SnapshotTable(progress.spark, f"{progress.path}/carried")

    def before(self, batch: Batch | None = None) -> DataFrame | None:
        """Return the state before `batch` (the latest if omitted), or `None` if there is none."""
        version = self._table.latest_version(before=batch.number if batch else None)
        return None if version is None else self._table.read(version)

    def hand_on(self, batch: Batch, state: DataFrame) -> DataFrame:
        """Save the output state of `batch` for the next batch and return the saved snapshot."""
        return self._table.replace(state, batch.number)


@contextmanager
def running(
    *jobs: StreamJob, trigger_seconds: float = 0
) -> Iterator[list[StreamingQuery]]:
    """Start the jobs, yield their queries and stop them on exit."""
    with ExitStack() as stack:
        queries = []
        for job in jobs:
            queries.append(job.start(trigger_seconds))
            stack.callback(queries[-1].stop)
        yield queries
