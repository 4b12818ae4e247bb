"""Failure recovery and fault injection utilities."""

import logging
import re
from collections.abc import Sequence
from typing import NoReturn
from uuid import uuid4

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.functions.times import utc_now
from paysentry.operators.messages import encode_scored
from paysentry.operators.monitoring import filter_flagged
from paysentry.sources.database import DatabaseStore
from paysentry.sources.stores import Insertion, Store
from paysentry.streaming.jobs import StreamJob
from paysentry.streaming.scorer import Route

log = logging.getLogger(__name__)


def republish(transactions: DataFrame, routes: Sequence[Route]) -> None:
    """Republish stored transactions as scored messages to backfill a consumer."""
    envelope = {"message_id": F.col("id"), "received_at": F.lit(utc_now())}
    messages = encode_scored(transactions).withColumns(envelope)
    batch_key = uuid4().hex
    for route in routes:
        route.send(messages, batch_key)


def repair_missing_alerts(
    transactions: DataFrame, alert_store: Store | DatabaseStore
) -> Insertion:
    """Backfill missing alerts for flagged transactions, leaving existing alerts unchanged."""
    flagged = filter_flagged(transactions).select(
        *alert_store.fields, F.col("id").alias("arrival")
    )
    return alert_store.insert(flagged, "arrival")


class RehearsedFailure(RuntimeError):
    """An error raised deliberately during a recovery drill."""


def fail(*_: object, **__: object) -> NoReturn:
    """Raise `RehearsedFailure`. Use as a listener to fail a loader right after its write."""
    raise RehearsedFailure("failing on purpose, as part of a recovery drill")


class FailingRoute(Route):
    """A route that simulates an unreachable topic."""

    send = fail


def run_expecting_failure(job: StreamJob, must_fail: bool = True) -> None:
    """Run a job with an injected fault, re-raising any error other than `RehearsedFailure`.

    If `must_fail` is set, raise `RuntimeError` when the job completes without failing.
    """
    try:
        job.catch_up()
    except StreamingQueryException as error:
        cause = re.search(rf"{RehearsedFailure.__name__}: .*", str(error))
        if cause is None:
            raise
        log.warning("%s stopped: %s", type(job).__name__, cause.group())
    else:
        if must_fail:
            raise RuntimeError(
                f"the drill proves nothing: {type(job).__name__} never failed"
            )
