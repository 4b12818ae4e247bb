"""Tests for streaming jobs across restarts, failures and batch boundaries, using synthetic data."""

import json
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from paysentry.model.logistic import TERM_SCHEMA, FraudModel
from paysentry.operators.messages import decode_scored
from paysentry.operators.ordered import Slices
from paysentry.operators.throughput import processing_metrics
from paysentry.plans import (
    loading,
    loading_sql,
    stream_monitors,
    stream_monitors_sql,
    stream_scoring,
)
from paysentry.plans.export import CLOCK, TABLES, load_saved_model
from paysentry.plans.stream_scoring_sql import (
    SINGLE_BATCH_ROUTED_MESSAGES,
    SINGLE_BATCH_STANDALONE_MESSAGES,
    STREAM_SCORE_WITH_HISTORY,
)
from paysentry.schemas import ALERT, MESSAGE, RAW_PAYMENT, TEXT
from paysentry.session import cached, side_by_side
from paysentry.settings import (
    ALERTS_TOPIC,
    DEPLOYED,
    INCOMING_TOPIC,
    STANDALONE,
    TRANSACTIONS_TOPIC,
)
from paysentry.sources.database import Database, DatabaseStore
from paysentry.sources.stores import alert_store
from paysentry.sources.tables import BatchTable, create_local_dataframe
from paysentry.sources.topics import KAFKA_RECORD, FolderTopic, open_topic
from paysentry.streaming.delivery import AlertDeliveryMonitor
from paysentry.streaming.deployment import Deployment
from paysentry.streaming.jobs import running
from paysentry.streaming.lateness import LatenessSplitter
from paysentry.streaming.live import AlertPush, LiveHighRiskUsers, LiveKpis, LogFollower
from paysentry.streaming.loader import Loader
from paysentry.streaming.recovery import FailingRoute, fail, run_expecting_failure
from paysentry.streaming.scorer import Scorer
from paysentry.streaming.user_features import HistoryScorer, UserFeatureJob
from tests.support import (
    assert_same_rows,
    at,
    is_fully_cached,
    get_physical_plan,
    collect_rows,
    run_sql,
    running_ahead,
    table,
    collect_sorted_tuples,
    collect_sorted_values,
)


@pytest.fixture
def system(spark, tiny_dir, tmp_path):
    deployment = Deployment(spark, str(tmp_path))
    deployment.models.save(load_saved_model(spark, tiny_dir))
    return deployment


def track_cache_state_at_parallel_runs(monkeypatch, module):
    """Record whether all caches are materialized each time `module` starts parallel jobs."""
    cached_dfs, cache_states = [], []

    def spy_cached(df):
        cached_dfs.append(df)
        return cached(df)

    def spy_parallel_run(spark, jobs):
        cache_states.append(
            all(is_fully_cached(df) for df in cached_dfs if df.is_cached)
        )
        return side_by_side(spark, jobs)

    for module_name in ("jobs", "scorer"):
        monkeypatch.setattr(f"paysentry.streaming.{module_name}.cached", spy_cached)
    monkeypatch.setattr(f"paysentry.streaming.{module}.side_by_side", spy_parallel_run)
    return cache_states


def make_transaction_json(transaction_id, risk_score=0.0):
    defaults = {field.name: 0 for field in RAW_PAYMENT if field.dataType != TEXT}
    event_fields = {
        "Transaction_ID": transaction_id,
        "User_ID": "u",
        "Timestamp": "2024-01-30",
    }
    return json.dumps(defaults | event_fields | {"Risk_Score": risk_score})


def result(transaction_id, second=1, **fields):
    event_fields = {
        "Transaction_ID": transaction_id,
        "event_time": at(second).strftime("%FT%T.%f"),
    }
    defaults = {
        "User_ID": "u",
        "Transaction_Amount": 1,
        "fraud_flag": 1,
        "fraud_score": 0.95,
    }
    return json.dumps(defaults | event_fields | fields)


def send(spark, topic, first_id, *payloads, second=0):
    rows = [(first_id + n, at(second), payload) for n, payload in enumerate(payloads)]
    topic.publish(create_local_dataframe(spark, rows, MESSAGE), f"sent-{first_id}")


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (stream_scoring.stream_score_and_route, SINGLE_BATCH_ROUTED_MESSAGES),
        (stream_scoring.stream_score_single_topic, SINGLE_BATCH_STANDALONE_MESSAGES),
    ],
    ids=["routed", "standalone"],
)
def test_scorer_output_matches_reference_sql_for_single_batch(
    spark, request, folder, job, sql
):
    if folder == "awkward_dir":
        request.getfixturevalue("spread_out")
    folder = request.getfixturevalue(folder)
    assert_same_rows(collect_rows(job(spark, folder, batches=1)), run_sql(folder, sql))


STATEFUL_JOBS = {
    stream_monitors.stream_user_features: stream_monitors_sql.STREAM_USER_FEATURES,
    stream_monitors.stream_late_payments: stream_monitors_sql.STREAM_LATE_PAYMENTS,
    stream_monitors.stream_undelivered_alerts: stream_monitors_sql.STREAM_UNDELIVERED_ALERTS,
    stream_scoring.stream_score_with_history: STREAM_SCORE_WITH_HISTORY,
    loading.live_kpis: loading_sql.LIVE_KPIS,
}


@pytest.fixture(scope="module")
def in_six_batches(spark, awkward_dir):
    with running_ahead(
        spark, dict.fromkeys(STATEFUL_JOBS, awkward_dir), batches=6
    ) as futures:
        yield futures


@pytest.mark.parametrize("job", STATEFUL_JOBS)
def test_stateful_job_matches_reference_sql_across_batches(
    awkward_dir, in_six_batches, job
):
    assert_same_rows(
        in_six_batches[job].result(), run_sql(awkward_dir, STATEFUL_JOBS[job])
    )


def test_scorer_resumes_partially_published_batch_with_correct_counts_and_quarantine(
    spark, system, tiny_dir
):
    send(
        spark,
        system.topic(INCOMING_TOPIC),
        1,
        make_transaction_json("safe"),
        make_transaction_json("risky", 1.0),
        "{",
        make_transaction_json(None),
    )
    transactions_route, alerts_route = system.routes()
    with pytest.raises(StreamingQueryException, match="on purpose"):
        system.scorer(
            routes=[transactions_route, FailingRoute(alerts_route.topic)]
        ).catch_up()
    assert (
        collect_sorted_values(system.published(), "topic") == [TRANSACTIONS_TOPIC] * 2
    )

    system.models.save(load_saved_model(spark, tiny_dir, "lean"))
    scorer = system.scorer()
    scorer.catch_up()
    assert set(collect_sorted_values(system.published(), "model_name")) == {"deployed"}
    assert collect_sorted_values(transactions_route.topic.read(), "message_id") == [
        1,
        2,
    ]
    assert collect_sorted_values(alerts_route.topic.read(), "message_id") == [2]
    assert collect_sorted_tuples(scorer.counts.read().drop("batch")) == [(2, 1, 1)]
    assert collect_sorted_tuples(scorer.quarantine.read(), "message_id", "reason") == [
        (3, "not_an_object"),
        (4, "missing_fields"),
    ]


def test_failed_batch_succeeds_after_replacing_invalid_model(spark, system):
    valid_model = system.models.load()
    system.models.save(
        FraudModel(
            "unusable",
            create_local_dataframe(spark, [("absent", None, 1.0)], TERM_SCHEMA),
        )
    )
    send(spark, system.topic(INCOMING_TOPIC), 1, make_transaction_json("t"))
    with pytest.raises(StreamingQueryException, match="absent"):
        system.scorer().catch_up()
    system.models.save(valid_model)
    system.scorer().catch_up()
    assert collect_sorted_tuples(system.published(), "message_id", "model_name") == [
        (1, "deployed")
    ]


def test_from_latest_skips_only_messages_before_first_start(spark, system, tmp_path):
    source = FolderTopic(spark, str(tmp_path / "incoming"), from_latest=True)
    for message_id in (1, 2):
        send(spark, source, message_id, make_transaction_json("t"))
        system.scorer(source=source).catch_up()
    assert collect_sorted_values(system.published(), "message_id") == [2]


def test_from_latest_uses_position_not_message_id(spark, system, tmp_path):
    source = FolderTopic(spark, str(tmp_path / "incoming"), from_latest=True)
    for message_id in (9, 2):
        send(spark, source, message_id, make_transaction_json("t"))
        system.scorer(source=source).catch_up()
    assert collect_sorted_values(system.published(), "message_id") == [2]


@pytest.mark.parametrize(
    ("kind", "rules", "counts"),
    [
        (Scorer, DEPLOYED, [1, 1, 1]),
        (Scorer, STANDALONE, [2, 2, 1]),
        (HistoryScorer, DEPLOYED, [1, 1, 2]),
    ],
    ids=["deployed", "standalone", "with history"],
)
def test_feature_window_scope_across_batches(spark, system, kind, rules, counts):
    for first_id, risk_scores in [(1, [0.8, 0.7]), (3, [0.9])]:
        send(
            spark,
            system.topic(INCOMING_TOPIC),
            first_id,
            *(make_transaction_json("t", score) for score in risk_scores),
        )
        system.scorer(rules, kind=kind).catch_up()
    published_df = decode_scored(system.topic(TRANSACTIONS_TOPIC).read())
    actual = collect_sorted_tuples(
        published_df, "message_id", "failed_transaction_count_10m"
    )
    assert actual == list(enumerate(counts, start=1))


def test_history_scorer_decodes_and_scores_each_batch_once(spark, system, monkeypatch):
    cache_states = track_cache_state_at_parallel_runs(monkeypatch, "scorer")
    known_counts = []

    def spy_slices(df, order_by, row_count=None):
        known_counts.append(row_count)
        return Slices(df, order_by, row_count=row_count)

    monkeypatch.setattr("paysentry.streaming.user_features.Slices", spy_slices)
    # Synthetic batches: duplicate and invalid messages, one at the lateness cutoff, one past it.
    batches = {
        0: [
            make_transaction_json("t", 0.8),
            make_transaction_json("t", 0.8),
            None,
            make_transaction_json(None),
        ],
        600: [make_transaction_json("")],
        601: [make_transaction_json("t")],
    }
    scorer = system.scorer(kind=HistoryScorer)
    for second, payloads in batches.items():
        send(spark, system.topic(INCOMING_TOPIC), second, *payloads, second=second)
        scorer.catch_up()
    published_df = decode_scored(system.topic(TRANSACTIONS_TOPIC).read())
    actual = collect_sorted_tuples(
        published_df, "message_id", "failed_transaction_count_10m"
    )
    assert actual == [(0, 1), (1, 2), (600, 2), (601, 0)]
    assert collect_sorted_values(scorer.quarantine.read(), "message_id") == [2, 3]
    assert set(cache_states) == {True}
    assert known_counts == [2, 2, 0]


def test_run_expecting_failure_raises_when_job_succeeds(spark, system):
    send(spark, system.topic(ALERTS_TOPIC), 1, result("a"))
    with pytest.raises(RuntimeError, match="never failed"):
        run_expecting_failure(system.loader(ALERTS_TOPIC))


def test_loader_keeps_earliest_record_across_kafka_partitions(spark, tmp_path):
    records = [
        (0, 900, 0, "a", 1),
        (1, 5, 3_600, "a", 2),
        (2, 0, 7, "b", 3),
        (1, 4, 7, "b", 4),
    ]
    topic = open_topic(spark, f"archive:{tmp_path}/in")
    store = alert_store(spark, f"{tmp_path}/out")
    rows = [
        (
            partition,
            offset,
            at(second),
            result(transaction_id, Transaction_Amount=amount).encode(),
            None,
        )
        for partition, offset, second, transaction_id, amount in records
    ]
    topic.table.append(create_local_dataframe(spark, rows, KAFKA_RECORD), "all")
    folders = {
        "progress_folder": f"{tmp_path}/progress",
        "audit_folder": f"{tmp_path}/audit",
    }
    Loader(spark, name=ALERTS_TOPIC, source=topic, store=store, **folders).catch_up()
    stored_rows = collect_sorted_tuples(
        store.read(), "id", "transaction_id", "transaction_amount"
    )
    assert stored_rows == [(1, "a", 1.0), (2, "b", 4.0)]


def test_metrics_match_rows_stored_by_running_loaders(spark, tiny_dir):
    reports_df = loading.deployment_metrics_report(spark, tiny_dir)
    counts_df = reports_df.select("report_no", "transactions_stored", "alerts_stored")
    assert_same_rows(
        collect_rows(counts_df), run_sql(tiny_dir, loading_sql.STORED_COUNTS_PER_REPORT)
    )
    first, second = collect_rows(reports_df.orderBy("report_no"))
    assert 0 < first["total_time_ms"] < second["total_time_ms"]
    assert (
        second["messages_processed"]
        == second["transactions_stored"] + second["alerts_stored"]
    )
    assert (
        second["processing_time_ms"]
        == second["total_time_ms"] // second["messages_processed"]
    )


def test_alerts_are_pushed_and_logged_once_when_loader_fails_after_insert(
    spark, system
):
    send(
        spark,
        system.topic(ALERTS_TOPIC),
        1,
        result("a"),
        result("a"),
        result("b"),
        "{}",
    )
    with pytest.raises(StreamingQueryException, match="on purpose"):
        system.loader(ALERTS_TOPIC, listeners=[fail]).catch_up()
    store = system.store(ALERTS_TOPIC)
    assert store.read().count() == 2

    alert_push = AlertPush(store, f"{system.root}/pushed")
    loader = system.loader(ALERTS_TOPIC, store, [alert_push])
    loader.catch_up()
    log_df = loader.log.read()
    outcomes = dict(collect_sorted_tuples(log_df, "outcome", "messages"))
    assert (
        outcomes == {"stored": 2, "duplicate": 1, "rejected": 1} and log_df.count() == 3
    )
    assert collect_sorted_values(
        processing_metrics(log_df, at(0)), "messages_processed"
    ) == [2, 2]
    assert collect_sorted_values(loader.rejects.read(), "message_id") == [4]
    system.loader(
        ALERTS_TOPIC, store, [alert_push], progress="from-the-start"
    ).catch_up()
    pushed_alerts = collect_sorted_tuples(
        alert_push.sink.read(), "transaction_id", "severity"
    )
    assert pushed_alerts == [("a", "high"), ("b", "high")]


def test_loader_decodes_each_batch_once_and_logs_every_outcome(
    spark, system, monkeypatch, writes
):
    cache_states = track_cache_state_at_parallel_runs(monkeypatch, "loader")
    loader = system.loader(ALERTS_TOPIC)
    # Synthetic batches: only invalid messages, then only valid ones.
    for first_id, payloads in [
        (1, [None, "{", result(None)]),
        (4, map(result, ["a", "a", ""])),
    ]:
        send(spark, system.topic(ALERTS_TOPIC), first_id, *payloads)
        loader.catch_up()
    assert set(cache_states) == {True}
    _, empty_rejects_df = (df for path, df in writes if "/rejects/" in path)
    assert get_physical_plan(empty_rejects_df).startswith("LocalTableScan <empty>")
    assert collect_sorted_values(loader.rejects.read(), "message_id") == [1, 2, 3]
    outcomes = collect_sorted_tuples(loader.log.read(), "outcome", "messages")
    assert outcomes == [("duplicate", 1), ("rejected", 3), ("stored", 2)]


def test_long_strings_round_trip_through_database(spark, system):
    store = DatabaseStore(spark, Database.from_session(spark), "alerts", ALERT)
    alerts = [
        ("x" * 90_000 + suffix, "霧😀" * 40_000 + suffix) for suffix in ("", " ", "y")
    ]
    send(
        spark,
        system.topic(ALERTS_TOPIC),
        1,
        *(
            result(transaction_id, Location=location)
            for transaction_id, location in alerts
        ),
    )
    loader = system.loader(ALERTS_TOPIC, store)
    loader.catch_up()
    assert collect_sorted_tuples(store.read(), "transaction_id", "location") == alerts
    assert loader.rejects.read().isEmpty()


def test_loader_respects_existing_table_constraints(spark, system):
    database = Database.from_session(spark)
    connection = spark._jvm.java.sql.DriverManager.getConnection(database.url)
    connection.createStatement().executeUpdate(
        "CREATE TABLE alerts (id BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY,"
        " transaction_id VARCHAR(255) NOT NULL UNIQUE, user_id VARCHAR(255) NOT NULL,"
        " transaction_amount DOUBLE NOT NULL, transaction_type VARCHAR(255),"
        " event_time TIMESTAMP NOT NULL, fraud_flag INTEGER NOT NULL, fraud_score DOUBLE NOT NULL,"
        " location VARCHAR(255), created_at TIMESTAMP)"
    )
    connection.close()
    max_length_alert = result("a", Location="霧" * 255)
    oversized_alert = result("b", Location="x" * 256)
    send(
        spark,
        system.topic(ALERTS_TOPIC),
        1,
        max_length_alert,
        oversized_alert,
        result("a "),
    )
    store = DatabaseStore(spark, database, "alerts", ALERT)
    for checkpoint_name in ("first", "again"):
        loader = system.loader(ALERTS_TOPIC, store, progress=checkpoint_name)
        loader.catch_up()
        assert collect_sorted_tuples(store.read(), "message_id", "location") == [
            (1, "霧" * 255)
        ]
    assert set(
        collect_sorted_tuples(loader.rejects.read(), "message_id", "reason")
    ) == {(2, "does_not_fit")}


def test_live_high_risk_users_expire_alerts_as_clock_advances(spark, system):
    topic = system.topic(ALERTS_TOPIC)
    store = system.store(ALERTS_TOPIC)
    clock_times = iter([CLOCK, CLOCK + timedelta(seconds=10)])
    high_risk_users = LiveHighRiskUsers(
        store, f"{system.root}/users", clock=lambda: next(clock_times)
    )
    with running(system.loader(ALERTS_TOPIC, store, [high_risk_users])) as (query,):
        send(
            spark,
            topic,
            1,
            result("a", 9.5),
            result("b", 10),
            result("c", 0, User_ID="v"),
        )
        query.processAllAvailable()
        assert collect_sorted_tuples(high_risk_users.read()) == [
            (1, "u", 2),
            (2, "v", 1),
        ]
        send(
            spark,
            topic,
            4,
            result("d", 5),
            result("e", -5),
            result("f", 20, User_ID="w"),
        )
        query.processAllAvailable()
        assert collect_sorted_tuples(high_risk_users.read()) == [
            (1, "u", 1),
            (2, "w", 1),
        ]


def test_live_kpis_expire_rows_as_clock_advances(spark, system):
    topic = system.topic(TRANSACTIONS_TOPIC)
    store = system.store(TRANSACTIONS_TOPIC)
    clock_times = iter([CLOCK, CLOCK + timedelta(seconds=10)])
    kpis = LiveKpis(store, f"{system.root}/kpis", clock=lambda: next(clock_times))
    with running(system.loader(TRANSACTIONS_TOPIC, store, [kpis])) as (query,):
        send(spark, topic, 1, result("a", 9.5), result("b", 10), result("c", 10.5))
        query.processAllAvailable()
        assert collect_sorted_tuples(
            kpis.read(), "total_transactions", "fraud_detected"
        ) == [(3, 3)]
        send(spark, topic, 4, result("d", 20))
        query.processAllAvailable()
        assert collect_sorted_tuples(
            kpis.read(), "total_transactions", "fraud_detected"
        ) == [(2, 3)]


def append_payment(spark, source, arrival_seq, user_id, second, received_second=None):
    row = {
        "arrival_seq": arrival_seq,
        "user_id": user_id,
        "event_time": at(second),
        "received_at": at(second if received_second is None else received_second),
        "transaction_amount": float(arrival_seq),
    }
    source.append(table(spark, source.schema, [row]), str(arrival_seq))


def test_user_history_persists_across_restarts_and_expires(spark, tmp_path):
    source = BatchTable(spark, f"{tmp_path}/payments", TABLES["payments"])
    for payment in [(1, "a", 0), (2, "b", 1200), (3, "a", 600, 1200), (4, "b", 1801)]:
        append_payment(spark, source, *payment)
        job = UserFeatureJob(
            spark, source.read_stream(), f"{tmp_path}/progress", f"{tmp_path}/out"
        )
        job.catch_up()
    emitted_rows = collect_sorted_tuples(
        job.sink.read(), "arrival_seq", "frame_rows", "avg_transaction_amount_10m"
    )
    assert emitted_rows == [(1, 1, 1.0), (2, 1, 2.0), (3, 2, 2.0), (4, 1, 4.0)]
    assert collect_sorted_values(job.history.before(), "user_id") == ["b", "b"]


def test_stream_time_persists_across_restarts_without_data_loss(spark, tmp_path):
    source = BatchTable(spark, f"{tmp_path}/payments", TABLES["payments"])
    for payment in [(1, "a", 1000), (2, "b", 400), (3, "c", 399.5)]:
        append_payment(spark, source, *payment)
        job = LatenessSplitter(
            spark, source.read_stream(), f"{tmp_path}/progress", str(tmp_path)
        )
        job.catch_up()
    assert collect_sorted_values(job.on_time.read(), "arrival_seq") == [1, 2]
    assert collect_sorted_tuples(job.late.read(), "stream_time", "seconds_behind") == [
        (at(1000), 600)
    ]


def test_log_entries_are_deduplicated_across_batches_and_restarts(spark, tmp_path):
    log_table = BatchTable(spark, f"{tmp_path}/log", TABLES["ingest_log"])
    first_entry = (1, "t", "stored", 300, at(0))
    second_entry = (2, "t", "stored", None, at(5))
    for batch_id, entries in enumerate([[first_entry], [second_entry, first_entry]]):
        log_table.append(
            create_local_dataframe(spark, entries, log_table.schema), str(batch_id)
        )
        follower = LogFollower(
            spark, log_table.read_stream(), f"{tmp_path}/progress", f"{tmp_path}/out"
        )
        follower.catch_up()
    assert collect_sorted_tuples(follower.metrics.read()) == [
        (at(0), 2, 150, True, 2, 150)
    ]


def test_delivery_monitor_waits_for_alert_topic_up_to_max_lag(spark, system):
    transactions_topic = system.topic(TRANSACTIONS_TOPIC)
    alerts_topic = system.topic(ALERTS_TOPIC)
    monitor = AlertDeliveryMonitor(
        spark,
        transactions=transactions_topic,
        alerts=alerts_topic,
        progress_folder=f"{system.root}/watch",
        sink_folder=f"{system.root}/findings",
        max_lag_seconds=3_000,
    )
    send(spark, transactions_topic, 1, result("slow"), result("lost"))
    send(spark, transactions_topic, 3, "{}", second=3_000)
    monitor.catch_up()
    assert monitor.findings.read().isEmpty()

    send(spark, alerts_topic, 1, result("slow"), second=600)
    send(spark, transactions_topic, 4, result("last"), second=4_000)
    monitor.catch_up()
    assert collect_sorted_values(monitor.findings.read(), "transaction_id") == ["lost"]
    monitor.close()
    assert collect_sorted_values(monitor.findings.read(), "transaction_id") == [
        "last",
        "lost",
    ]
    with pytest.raises(ValueError, match="closed"):
        monitor.catch_up()
