"""Tests for tables, stores, topics and the database backend."""

import re
from contextlib import contextmanager
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from paysentry.operators import uniqueness
from paysentry.operators.monitoring import fraud_kpis
from paysentry.operators.ordered import SLICE
from paysentry.plans import loading, messages, scoring
from paysentry.plans.export import CLOCK, read_table, stored_alerts, stored_transactions
from paysentry.plans.loading_sql import (
    FIRST_LOADABLE_ALERTS,
    FIRST_LOADABLE_TRANSACTIONS,
)
from paysentry.schemas import LONG, TRANSACTION, build_schema
from paysentry.sources import database, segments, stores
from paysentry.sources.database import Database, DatabaseStore
from paysentry.sources.folders import Folder
from paysentry.sources.stores import Store, alert_store, transaction_store
from paysentry.sources.tables import BatchTable, SnapshotTable, write_split
from paysentry.sources.topics import from_kafka_records, open_topic, to_kafka_records
from paysentry.streaming.recovery import RehearsedFailure, fail, repair_missing_alerts
from tests.support import (
    assert_same_rows,
    at,
    get_physical_plan,
    collect_rows,
    run_sql,
    table,
    collect_sorted_tuples,
    collect_sorted_values,
)

STORE_INPUT_SCHEMA = build_schema(TRANSACTION, message_id=LONG)


def make_store_input(spark, *rows):
    """Build a store input DataFrame from (transaction ID, message ID, seconds offset) tuples."""
    defaults = {
        "user_id": "u",
        "transaction_amount": 1.0,
        "fraud_flag": 1,
        "fraud_score": 0.7,
    }
    return table(
        spark,
        STORE_INPUT_SCHEMA,
        [
            defaults | {"transaction_id": t, "message_id": m, "event_time": at(s)}
            for t, m, s in rows
        ],
    )


@pytest.fixture(params=["folder", "folder with shuffled keys", "database"])
def open_store(request, spark, tmp_path, monkeypatch):
    """Return a factory that reopens the same transaction store. The database runs in-process."""
    if request.param == "database":
        return partial(
            DatabaseStore, spark, Database.from_session(spark), "payments", TRANSACTION
        )
    if request.param != "folder":
        monkeypatch.setattr(uniqueness, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(stores, "_MAX_LOOKUPS", 1)
    return partial(transaction_store, spark, str(tmp_path))


def test_store_deduplicates_by_exact_id_keeping_first_arrival(spark, open_store):
    first_batch = make_store_input(
        spark, ("a", 9, 1), ("a", 2, 0.000001), ("a ", 3, -5), ("A", 4, 0), ("", 1, 0)
    )
    open_store().insert(first_batch, "message_id")
    inserted = open_store().insert(
        make_store_input(spark, ("a", 0, 7), ("霧", 10, 0)), "message_id"
    )
    assert collect_sorted_values(inserted.rows, "transaction_id") == ["霧"]
    stored_rows = collect_sorted_tuples(
        open_store().read(), "id", "transaction_id", "event_time"
    )
    assert len({row[0] for row in stored_rows}) == 5
    assert [row[1] for row in stored_rows] == ["", "a", "a ", "A", "霧"]
    assert collect_sorted_tuples(open_store().read(at(0.000001)), "event_time") == [
        (at(0.000001),)
    ]


@pytest.mark.usefixtures("spread_out")
def test_insert_assigns_ids_in_timestamp_order_across_slices(spark, tmp_path):
    store = transaction_store(spark, str(tmp_path))
    batch = make_store_input(spark, *((f"t{n}", -n, n * 0.000001) for n in range(40)))
    store.insert(batch, ["event_time", "message_id"])
    stored_rows = collect_sorted_tuples(store.read(), "id", "transaction_id")
    assert stored_rows == [(n + 1, f"t{n}") for n in range(40)]


@pytest.mark.usefixtures("spread_out")
def test_insert_assigns_ids_once_and_reports_row_count(spark, tmp_path, writes):
    store = transaction_store(spark, str(tmp_path))
    ids = [None, "", *(f"t{n:02d}" for n in range(20))]
    inserted = store.insert(
        make_store_input(spark, *((t, n, 0) for n, t in enumerate(ids * 2))),
        "message_id",
    )
    (index_df,) = (df for path, df in writes if path.endswith("/keys"))
    assert SLICE not in get_physical_plan(index_df)
    assert collect_sorted_values(store.keys(), "transaction_id") == ids
    assert collect_sorted_tuples(inserted.rows, "id", "transaction_id") == list(
        enumerate(ids, start=1)
    )
    assert inserted.known_count == len(ids)


def test_insert_into_empty_store_skips_key_lookup(spark, tmp_path, monkeypatch):
    store = transaction_store(spark, str(tmp_path))
    monkeypatch.setattr(store.segments, "keys", fail)
    assert store.insert(make_store_input(spark), "message_id").count() == 0
    assert (
        store.insert(
            make_store_input(spark, ("a", 2, 0), ("a", 1, 0)), "message_id"
        ).count()
        == 1
    )
    assert collect_sorted_tuples(store.read(), "id", "message_id") == [(1, 1)]


def test_replayed_batch_returns_its_rows_without_reinserting(spark, open_store):
    batch = make_store_input(spark, ("a", 1, 0))
    attempts = [open_store().insert(batch, "message_id", "batch-1") for _ in range(2)]
    assert [(attempt.replayed, attempt.rows.count()) for attempt in attempts] == [
        (False, 1),
        (True, 1),
    ]
    assert open_store().insert(make_store_input(spark), "message_id").rows.isEmpty()
    assert open_store().read().count() == 1


def test_insert_scans_few_files_after_many_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(segments, "KEYS_PER_BUCKET", 4)
    store = Store(spark, str(tmp_path), TRANSACTION, retention_seconds=0)
    history_df = make_store_input(spark, *((f"t{n}", n, n) for n in range(64)))
    store.adopt(history_df.withColumn("id", F.col("message_id")), apart_by=F.col("id"))
    assert len(store.read().inputFiles()) == 64

    key_scans, read_keys = [], store.segments.keys
    monkeypatch.setattr(
        store.segments,
        "keys",
        lambda *args: key_scans.append(read_keys(*args)) or key_scans[-1],
    )
    inserted = store.insert(
        make_store_input(spark, ("t0", 100, 0), ("new", 101, 0)), "message_id"
    )
    assert collect_sorted_tuples(inserted.rows, "transaction_id", "id") == [("new", 64)]
    assert len(key_scans[0].inputFiles()) <= 2 and "In(digest" in get_physical_plan(
        key_scans[0]
    )
    assert len(store.read().inputFiles()) == 2 == len(list(tmp_path.glob("rows/*")))
    assert store.read().count() == 65


def test_compaction_is_crash_safe_and_keeps_files_from_other_runs(
    spark, tmp_path, monkeypatch
):
    for batch_id in range(2):
        batch = make_store_input(spark, (f"t{batch_id}", batch_id, 0))
        transaction_store(spark, str(tmp_path)).insert(
            batch, "message_id", f"batch-{batch_id}"
        )
    store = Store(spark, str(tmp_path), TRANSACTION, retention_seconds=0)
    rows_before = collect_rows(store.read())
    with monkeypatch.context() as patch, pytest.raises(RehearsedFailure):
        patch.setattr(store.segments, "commit", fail)
        store.compact()
    assert_same_rows(
        collect_rows(transaction_store(spark, str(tmp_path)).read()), rows_before
    )

    store.compact()
    files = store.read().inputFiles()
    store.compact()
    assert len(files) == 1 and store.read().inputFiles() == files
    assert len(store.segments.unlisted()) == 2 * 3
    assert store.insert(
        make_store_input(spark, ("t0", 9, 0)), "message_id"
    ).rows.isEmpty()
    assert collect_sorted_values(
        store.insert(batch, "message_id", "batch-1").rows, "transaction_id"
    ) == ["t1"]
    assert_same_rows(collect_rows(store.read()), rows_before)


def test_compaction_indexes_merged_files_after_validation(spark, tmp_path, writes):
    store = Store(spark, str(tmp_path), TRANSACTION, retention_seconds=0)
    history_df = make_store_input(
        spark, ("a", 1, 0), ("a", 2, 0), ("", 3, -1), (None, 4, 0)
    )
    store.adopt(history_df.withColumn("id", F.col("message_id")), apart_by=F.col("id"))
    rows_before = collect_rows(store.read())
    writes.clear()
    with pytest.raises(RehearsedFailure):
        store.compact(check=fail)
    assert store.segments.unlisted() == []

    store.compact()
    (index_df,) = (df for path, df in writes if path.endswith("/keys"))
    assert sorted(index_df.inputFiles()) == sorted(store.read().inputFiles())
    assert get_physical_plan(index_df).count("Exchange") == 1
    assert collect_sorted_values(store.keys(), "transaction_id") == [None, "", "a", "a"]
    assert_same_rows(collect_rows(store.read()), rows_before)


def test_compaction_leaves_store_unchanged_when_indexing_fails(
    spark, tmp_path, monkeypatch
):
    store = transaction_store(spark, str(tmp_path))
    store.insert(make_store_input(spark, ("a", 1, 0)), "message_id")
    manifest_before = store.segments.manifest()
    monkeypatch.setattr(store.segments, "index", fail)
    with pytest.raises(RehearsedFailure):
        store.compact()
    assert (
        store.segments.manifest() == manifest_before and store.segments.unlisted() == []
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_anti_join_precedes_deduplication_shuffle_only_when_broadcast(spark, broadcast):
    stored_df = make_store_input(spark, ("a", 1, 0), (None, 2, 0))
    incoming_df = make_store_input(
        spark, *((t, 9 - n, 0) for n, t in enumerate(["a", "", None] * 2))
    )
    key_bytes = 0 if broadcast else uniqueness.MAX_BROADCAST_BYTES + 1
    new_df = uniqueness.deduplicate_new_rows(
        incoming_df, stored_df, "transaction_id", "message_id", key_bytes
    )
    pre_shuffle_plan = get_physical_plan(new_df).partition("partial_min_by")[2]
    assert ("LeftAnti" in pre_shuffle_plan) == broadcast
    assert collect_sorted_tuples(new_df, "transaction_id", "message_id") == [
        (None, 4),
        ("", 5),
    ]


def test_batch_over_lookup_limit_is_sized_in_one_pass(spark, tmp_path, monkeypatch):
    store = transaction_store(spark, str(tmp_path))
    store.insert(make_store_input(spark, ("a", 1, 0)), "message_id")
    monkeypatch.setattr(stores, "_MAX_LOOKUPS", 1)
    monkeypatch.setattr(stores, "few_rows", fail)
    inserted = store.insert(
        make_store_input(spark, ("a", 2, 0), ("b", 3, 0)), "message_id"
    )
    assert collect_sorted_values(inserted.rows, "transaction_id") == ["b"]


def test_commit_detects_concurrent_writer(spark, tmp_path):
    first_writer, second_writer = (
        transaction_store(spark, str(tmp_path)).segments for _ in range(2)
    )
    manifest = first_writer.manifest()
    second_writer.commit(manifest, last_id=1)
    with pytest.raises(OSError, match="another writer"):
        first_writer.commit(manifest, last_id=2)


def test_compact_store_preserves_rows_and_writes_one_file_per_date(spark, tiny_dir):
    rows = collect_rows(loading.compact_store(spark, tiny_dir))
    files_before, files_after = (
        {row.pop(column) for row in rows} for column in ("file_before", "file_after")
    )
    expected = run_sql(
        tiny_dir, f"SELECT {', '.join(list(rows[0])[:-1])} FROM stored_transactions"
    )
    assert (
        len(files_after)
        == len({row.pop("event_date") for row in rows})
        < len(files_before) / 5
    )
    assert all(files_before) and all(files_after)
    assert_same_rows(rows, expected)


def test_rows_staged_twice_by_task_retry_are_inserted_once(spark, monkeypatch):
    monkeypatch.setattr(database, "first_arrivals", lambda df, *_: df.union(df))
    store = DatabaseStore(spark, Database.from_session(spark), "payments", TRANSACTION)
    store.insert(make_store_input(spark, ("a", 1, 0), ("b", 2, 0)), "message_id")
    assert collect_sorted_values(store.read(), "transaction_id") == ["a", "b"]


@pytest.mark.parametrize("keep_ids", [False, True])
def test_database_inserts_batch_in_order_without_sorting(spark, monkeypatch, keep_ids):
    """Check the query plan for sorts, since whether one spills and fails depends on free memory."""
    store = DatabaseStore(spark, Database.from_session(spark), "payments", TRANSACTION)
    plans = []
    original_transaction = store._transaction

    @contextmanager
    def record_query_plans():
        def execute_update(sql):
            statement.executeUpdate(sql)
            last_plan_sql = "VALUES SYSCS_UTIL.SYSCS_GET_RUNTIMESTATISTICS()"
            if sql.startswith('INSERT INTO "payments" '):
                plans.extend(database._fetch_first_row(statement, last_plan_sql))

        with original_transaction() as statement:
            statement.execute("CALL SYSCS_UTIL.SYSCS_SET_RUNTIMESTATISTICS(1)")
            yield SimpleNamespace(
                executeUpdate=execute_update, executeQuery=statement.executeQuery
            )

    monkeypatch.setattr(store, "_transaction", record_query_plans)
    batch = make_store_input(spark, ("a", 3, 0), ("霧", 1, 0), ("", 2, 0))
    if keep_ids:
        store.adopt(
            batch.withColumns({"id": batch.message_id, "created_at": batch.event_time})
        )
    else:
        store.insert(batch, "message_id")
    assert collect_sorted_tuples(store.read(), "id", "transaction_id") == [
        (1, "霧"),
        (2, ""),
        (3, "a"),
    ]
    (plan,) = plans
    assert "Scan ResultSet" in plan and "Sort ResultSet" not in plan


def test_write_split_writes_only_missing_output(spark, tmp_path):
    even_table, odd_table = (
        BatchTable(spark, f"{tmp_path}/{name}", build_schema(id=LONG))
        for name in ("e", "o")
    )
    even_table.append(spark.range(0, 4, 2), "first")
    for _ in range(2):
        folders = even_table.batch_folder("first"), odd_table.batch_folder("first")
        write_split(spark.range(4), F.col("id") % 2 == 0, *folders)
    assert (
        collect_sorted_values(even_table.read(), "id"),
        collect_sorted_values(odd_table.read(), "id"),
    ) == ([0, 2], [1, 3])


def test_lookback_prunes_date_partitions(spark, tmp_path):
    store = transaction_store(spark, str(tmp_path), clock=lambda: CLOCK)
    store.insert(make_store_input(spark, ("a", 1, -1), ("b", 2, 0)), "message_id")
    for df in (store.read(at(0)), fraud_kpis(store.read(), CLOCK)):
        assert re.search(
            r"PartitionFilters: \[[^]]*event_date[^]]*2024-01-30", get_physical_plan(df)
        )
    assert collect_sorted_tuples(store.read(at(0)), "transaction_id", "created_at") == [
        ("b", CLOCK)
    ]


def test_parent_of_bare_folder_name_is_working_directory(spark):
    assert Folder(spark, "tokens").parent().path == "."


def test_failed_write_exposes_no_partial_data(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), build_schema(id=LONG))
    with pytest.raises(Exception, match="halfway"):
        batch_table.append(
            spark.range(8).filter("assert_true(id < 7, 'halfway') IS NULL"), "first"
        )
    assert batch_table.read().isEmpty()
    assert batch_table.append(spark.range(3), "first") and not batch_table.append(
        spark.range(9), "first"
    )
    assert collect_sorted_values(batch_table.read(), "id") == [0, 1, 2]


def test_snapshot_cleanup_removes_only_versions_from_current_run(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).replace(spark.range(1))
    reopened_table = SnapshotTable(spark, str(tmp_path), keep=1)
    for row_count in (2, 3):
        reopened_table.replace(spark.range(row_count))
    Folder(spark, str(tmp_path)).create().discard()
    assert list(map(int, reopened_table.folder.labels("version"))) == [1, 3]
    assert reopened_table.read().count() == 3


def test_repair_missing_alerts_is_idempotent(spark, tiny_dir, tmp_path):
    transactions = stored_transactions(spark, tiny_dir)
    alerts = alert_store(spark, str(tmp_path))
    alerts.adopt(stored_alerts(spark, tiny_dir))
    assert not repair_missing_alerts(transactions, alerts).rows.isEmpty()
    assert repair_missing_alerts(transactions, alerts).rows.isEmpty()
    ids = collect_sorted_values(alerts.read(), "id")
    assert len(set(ids)) == len(ids) and None not in ids


def test_backfill_rerun_replaces_previous_output(spark, tiny_dir, tmp_path):
    run_backfill = partial(
        scoring.backfill_rolling_scores, spark, tiny_dir, output=str(tmp_path)
    )
    first_run_rows = collect_rows(run_backfill())
    assert_same_rows(collect_rows(run_backfill()), first_run_rows)
    flagged_table = SnapshotTable(spark, f"{tmp_path}/flagged")
    quarantine_table = SnapshotTable(spark, f"{tmp_path}/quarantine")
    assert flagged_table.read().count() == sum(
        row["fraud_flag"] for row in first_run_rows
    )
    assert (
        min(map(len, collect_sorted_values(quarantine_table.read(), "missing_fields")))
        > 0
    )


def test_each_raw_message_is_either_parsed_or_quarantined(spark, awkward_dir, tmp_path):
    quarantined_df = messages.quarantine_raw_messages(
        spark, awkward_dir, output=str(tmp_path)
    )
    parsed_df = SnapshotTable(spark, f"{tmp_path}/payments").read()
    output_ids = collect_sorted_values(
        quarantined_df, "message_id"
    ) + collect_sorted_values(parsed_df, "message_id")
    assert sorted(output_ids) == collect_sorted_values(
        read_table(spark, awkward_dir, "raw_messages"), "message_id"
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_alerts_round_trip_through_database(spark, request, folder):
    folder = request.getfixturevalue(folder)
    loaded_df = loading.load_alerts_to_database(spark, folder)
    expected = run_sql(folder, FIRST_LOADABLE_ALERTS)
    assert_same_rows(collect_rows(loaded_df.drop("id", "created_at")), expected)
    assert len(set(collect_sorted_values(loaded_df, "id"))) == len(expected)


def test_transactions_round_trip_through_database(spark, data_dir):
    loaded_df = loading.load_transactions_to_database(spark, data_dir).drop(
        "id", "created_at"
    )
    assert_same_rows(
        collect_rows(loaded_df), run_sql(data_dir, FIRST_LOADABLE_TRANSACTIONS)
    )


def test_kafka_round_trip_preserves_message_id_and_model_name(spark):
    schema = "message_id long, payload string, model_name string"
    sent_df = spark.createDataFrame([(42, "{}", "lean")], schema)
    records_df = to_kafka_records(sent_df).withColumns(
        {"partition": F.lit(2), "offset": F.lit(7)}
    )
    assert collect_sorted_tuples(from_kafka_records(records_df), *sent_df.columns) == [
        (42, "{}", "lean")
    ]


def test_kafka_records_convert_to_messages_and_back(spark):
    schema = "offset long, partition int, timestamp timestamp, value binary"
    records_df = spark.createDataFrame(
        [(7, 1, at(0), "é".encode()), (7, 2, at(0), None)], schema
    )
    received_df = from_kafka_records(records_df)
    assert len(set(collect_sorted_values(received_df, "message_id"))) == 2
    sent_df = to_kafka_records(received_df)
    assert sent_df.dtypes[1:] == [("headers", "array<struct<key:string,value:binary>>")]
    assert collect_sorted_values(sent_df, "value") == [None, "é".encode()]


def test_kafka_url_is_parsed_into_connector_options(spark):
    topic = open_topic(
        spark, "kafka://one:9092,two:9092/transactions?maxOffsetsPerTrigger=9"
    )
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "transactions",
        "startingOffsets": "latest",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "9",
    }
    assert topic.write_options()["topic"] == "transactions"
