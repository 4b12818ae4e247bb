"""Route late payments to a separate table, since a watermark would drop them silently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.numbers import truncating_div
from paysentry.functions.times import MICROS_PER_SECOND
from paysentry.operators.ordered import with_running_aggregates
from paysentry.schemas import LONG, TIME, build_schema
from paysentry.settings import LATENESS_SECONDS
from paysentry.sources.tables import BatchTable, write_split
from paysentry.streaming.jobs import Batch, BatchStateTable, StreamJob


class LatenessSplitter(StreamJob):
    """Writes each payment to either the `on_time` or the `late` table.

    Stream time is the running maximum of `event_time` in `arrival` order. A payment is late if it
    is more than `lateness_seconds` behind stream time. Unlike a watermark, stream time advances per
    row, so the result doesn't depend on batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        payments: DataFrame,
        progress_folder: str,
        sink_folder: str,
        lateness_seconds: int = LATENESS_SECONDS,
        arrival: Sequence[str] = ("arrival_seq",),
    ):
        super().__init__(spark, progress_folder)
        late_schema = build_schema(
            payments.schema, stream_time=TIME, seconds_behind=LONG
        )
        self.on_time = BatchTable(spark, f"{sink_folder}/on_time", payments.schema)
        self.late = BatchTable(spark, f"{sink_folder}/late", late_schema)
        self._payments = payments
        self._lateness = lateness_seconds
        self._arrival = arrival
        self._stream_time = BatchStateTable(self.progress)

    def stream(self) -> DataFrame:
        """Return the payment stream."""
        return self._payments

    def process(self, batch: Batch) -> None:
        """Split a batch by lateness and save the stream time for the next batch."""
        previous_state = self._stream_time.before(batch)
        previous_stream_time = (
            F.lit(None) if previous_state is None else previous_state.scalar()
        )
        stream_time = F.greatest("latest", previous_stream_time).alias("stream_time")
        lag_us = F.unix_micros("stream_time") - F.unix_micros("event_time")
        with_lag = (
            with_running_aggregates(
                batch.rows, self._arrival, maxima={"latest": F.col("event_time")}
            )
            .select(*batch.rows.columns, stream_time)
            .withColumn("seconds_behind", truncating_div(lag_us, MICROS_PER_SECOND))
        )
        late, on_time = (
            sink.batch_folder(batch.key) for sink in (self.late, self.on_time)
        )
        write_split(
            with_lag, lag_us > self._lateness * MICROS_PER_SECOND, late, on_time
        )
        new_state = batch.rows.agg(F.max("event_time").alias("latest")).select(
            stream_time
        )
        self._stream_time.hand_on(batch, new_state)
