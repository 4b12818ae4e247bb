"""Streaming job that scores raw payment messages and publishes the results."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.times import utc_now
from paysentry.model.registry import ModelFolder
from paysentry.model.scoring import batch_stats
from paysentry.operators.features import with_rolling_features
from paysentry.operators.messages import (
    REJECTED_MESSAGE_SCHEMA,
    REQUIRED_TO_SCORE,
    encode_scored,
    parse_transactions,
    split_rejects,
    with_rejection_reason,
)
from paysentry.operators.monitoring import filter_flagged
from paysentry.schemas import LONG, build_schema
from paysentry.session import cached, side_by_side
from paysentry.settings import DEPLOYED, ScoringRules
from paysentry.sources.tables import BatchTable
from paysentry.sources.topics import Topic
from paysentry.streaming.jobs import Batch, StreamJob

log = logging.getLogger(__name__)

BATCH_COUNTS = build_schema(total_count=LONG, fraud_count=LONG, legitimate_count=LONG)


@dataclass(frozen=True)
class Route:
    """An output topic that receives either all scored messages or only the flagged ones."""

    topic: Topic
    flagged_only: bool = False

    def send(self, messages: DataFrame, batch_key: str) -> None:
        """Publish a batch of messages, filtering on `fraud_flag` if `flagged_only` is set."""
        self.topic.publish(
            filter_flagged(messages) if self.flagged_only else messages, batch_key
        )


class Scorer(StreamJob):
    """Scores each valid message with the current saved model and publishes it to every route.

    Rolling features are computed within each micro-batch. The model folder is checked before each
    batch, so a newly saved model is picked up without a restart. Two tables are written to the
    audit folder: `quarantine` (incomplete messages) and `counts` (one row per scored batch).
    """

    def __init__(
        self,
        spark: SparkSession,
        *,
        source: Topic,
        routes: Sequence[Route],
        model_folder: str,
        progress_folder: str,
        audit_folder: str,
        rules: ScoringRules = DEPLOYED,
    ):
        super().__init__(spark, progress_folder)
        self.source = source
        self.routes = routes
        self.rules = rules
        self.models = ModelFolder(spark, model_folder)
        self.quarantine = BatchTable(
            spark, f"{audit_folder}/quarantine", REJECTED_MESSAGE_SCHEMA
        )
        self.counts = BatchTable(spark, f"{audit_folder}/counts", BATCH_COUNTS)

    def stream(self) -> DataFrame:
        """Return the stream of parsed and validated source messages."""
        parsed_df = parse_transactions(self.source.read_stream(self.progress))
        return with_rejection_reason(parsed_df, REQUIRED_TO_SCORE)

    def process(self, batch: Batch) -> None:
        """Quarantine a batch's incomplete messages, then score and publish the valid ones.

        A marker pins the model version during publishing, so a replay produces the same scores.
        """
        marker = self.progress / f"batch-{batch.number}"
        (version,) = marker.labels("model") or [self.models.current_version()]
        valid_df, rejected_df = split_rejects(batch.rows)
        # The count materializes the cache. Otherwise each concurrent job would re-parse the batch.
        row_count = valid_df.count()
        model, _ = side_by_side(
            self.spark,
            [
                partial(self.models.load, int(version)),
                partial(self.quarantine.append, rejected_df, batch.key),
            ],
        )
        if row_count:
            features_df = self.with_features(replace(batch, rows=valid_df), row_count)
            scored_df = model.score(features_df, self.rules)
            (marker.create() / f"model={version}").create()
            self._publish(scored_df, model.name, batch)
            marker.discard()
            log.info(
                "batch %d: %s scored %d messages", batch.number, model.name, row_count
            )

    def with_features(self, valid_batch: Batch, row_count: int) -> DataFrame:
        """Add rolling features to a batch of valid messages."""
        return with_rolling_features(
            valid_batch.rows, "message_id", self.rules, row_count=row_count
        )

    def _publish(self, scored_df: DataFrame, model_name: str, batch: Batch) -> None:
        messages = encode_scored(scored_df).select(
            "message_id",
            F.lit(utc_now()).alias("received_at"),
            "payload",
            F.lit(model_name).alias("model_name"),
            "fraud_score",
            "fraud_flag",
        )
        with cached(messages):
            # Writing the counts materializes the cache, so the routes don't rescore the batch.
            self.counts.append(batch_stats(messages), batch.key)
            writes = [partial(route.send, messages, batch.key) for route in self.routes]
            side_by_side(self.spark, writes)
