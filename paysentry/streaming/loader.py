"""Load scored messages into a store, deduplicated by transaction id."""

import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.times import utc_now
from paysentry.operators.messages import (
    REJECTED_MESSAGE_SCHEMA,
    REQUIRED_TO_LOAD,
    normalize_scored,
    split_rejects,
    with_rejection_reason,
)
from paysentry.schemas import LONG, TEXT, TIME, build_schema
from paysentry.session import side_by_side
from paysentry.sources.database import DatabaseStore
from paysentry.sources.stores import Insertion, Store
from paysentry.sources.tables import BatchTable, create_local_dataframe
from paysentry.sources.topics import Topic
from paysentry.streaming.jobs import Batch, StreamJob

_OUTCOME = build_schema(outcome=TEXT, messages=LONG, elapsed_ms=LONG)
LOG_ENTRY = build_schema(_OUTCOME, entry_id=LONG, topic=TEXT, logged_at=TIME)

Listener = Callable[[Insertion], None]


class Loader(StreamJob):
    """Inserts the first valid message for each new transaction id into a store.

    Two tables are written under the audit folder: `rejects` holds invalid messages, and `log` holds
    each batch's `stored`, `duplicate` and `rejected` counts and its elapsed time. Listeners are
    notified of the rows each batch inserted.
    """

    def __init__(
        self,
        spark: SparkSession,
        *,
        name: str,
        source: Topic,
        store: Store | DatabaseStore,
        progress_folder: str,
        audit_folder: str,
        listeners: Sequence[Listener] = (),
    ):
        super().__init__(spark, progress_folder)
        self.name = name
        self.source = source
        self.store = store
        self.listeners = listeners
        self.rejects = BatchTable(
            spark, f"{audit_folder}/rejects", REJECTED_MESSAGE_SCHEMA
        )
        self.log = BatchTable(spark, f"{audit_folder}/log", LOG_ENTRY)

    def stream(self) -> DataFrame:
        """Decode the source messages into store rows and validate them."""
        normalized = normalize_scored(self.source.read_stream(self.progress))
        return with_rejection_reason(normalized, REQUIRED_TO_LOAD, self.store.accepts())

    def process(self, batch: Batch) -> None:
        """Write a batch's rejects, insert its new rows, log the counts and notify listeners."""
        start_time = time.monotonic()
        # The count materializes the cache; otherwise each concurrent job would decode the batch.
        received_count, rejected_count = batch.rows.agg(
            F.count("*"), F.count("reason")
        ).first()
        valid, rejected = split_rejects(batch.rows)
        arrival_cols = self.source.arrival
        candidates = valid.select(
            *dict.fromkeys([*self.store.fields, "message_id", *arrival_cols])
        )
        insert_result, _ = side_by_side(
            self.spark,
            [
                partial(self.store.insert, candidates, arrival_cols, batch.key),
                partial(
                    self.rejects.append,
                    rejected if rejected_count else rejected.limit(0),
                    batch.key,
                ),
            ],
        )
        elapsed_ms = round((time.monotonic() - start_time) * 1000)
        write_log = partial(
            self._log, insert_result, received_count, rejected_count, elapsed_ms
        )
        side_by_side(
            self.spark,
            [
                write_log,
                *(partial(listener, insert_result) for listener in self.listeners),
            ],
        )

    def _log(
        self,
        insert_result: Insertion,
        received_count: int,
        rejected_count: int,
        elapsed_ms: int,
    ) -> None:
        stored_count = insert_result.count()
        outcomes = [
            ("stored", stored_count, elapsed_ms),
            ("duplicate", received_count - rejected_count - stored_count, None),
            ("rejected", rejected_count, None),
        ]
        audit_cols = {
            "entry_id": F.xxhash64(F.lit(insert_result.batch_key), "outcome"),
            "topic": F.lit(self.name),
            "logged_at": F.lit(utc_now()),
        }
        entries = create_local_dataframe(self.spark, outcomes, _OUTCOME).filter(
            "messages > 0"
        )
        self.log.append(
            entries.withColumns(audit_cols).coalesce(1), insert_result.batch_key
        )
