"""End-to-end tests that run CLI commands in the order an operator would."""

import re

import pytest

from paysentry.cli import REPORTS, main
from paysentry.model.registry import ModelFolder
from paysentry.operators.monitoring import store_trend
from paysentry.plans import dashboard_sql, stream_scoring_sql
from paysentry.plans.export import read_table, stored_alerts, stored_transactions
from paysentry.schemas import RAW_PAYMENT
from paysentry.settings import ALERTS_TOPIC, INCOMING_TOPIC, TRANSACTIONS_TOPIC
from paysentry.sources.stores import alert_store, transaction_store
from paysentry.sources.tables import SnapshotTable
from paysentry.streaming.deployment import Deployment
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
    collect_sorted_values,
)


def paysentry(command):
    main(command.split())


@pytest.fixture
def system(spark, tiny_dir, tmp_path):
    """Create a deployment with an imported model and recorded messages on its incoming topic."""
    deployment = Deployment(spark, str(tmp_path))
    messages_df = read_table(spark, tiny_dir, "raw_messages")
    deployment.topic(INCOMING_TOPIC).publish(messages_df, "recorded")
    paysentry(
        f"import-model --terms {tiny_dir}/model_terms.parquet --name deployed"
        f" --model-folder {deployment.model_folder}"
    )
    return deployment


def test_run_command_executes_full_pipeline(spark, system, tiny_dir, capsys):
    paysentry(f"run --root {system.root} --once")
    store_dfs = (
        system.store(topic).read() for topic in (TRANSACTIONS_TOPIC, ALERTS_TOPIC)
    )
    expected = run_sql(tiny_dir, stream_scoring_sql.SCORE_INGEST_MONITOR)
    assert_same_rows(collect_rows(store_trend(*store_dfs)), expected)
    assert (
        not SnapshotTable(spark, f"{system.root}/live/alert_feed/figures")
        .read()
        .isEmpty()
    )
    metrics_df = SnapshotTable(
        spark, f"{system.root}/live/processing_metrics/figures"
    ).read()
    expected_count = sum(
        row["total_transactions"] + row["alert_count"] for row in expected
    )
    assert max(collect_sorted_values(metrics_df, "running_messages")) == expected_count
    paysentry(f"metrics --root {system.root}")
    assert re.search(
        rf"messages_processed +\| {expected_count} ", capsys.readouterr().out
    )


def test_model_export_import_round_trip_preserves_weights(spark, system):
    paysentry(
        f"export-model --model-folder {system.model_folder} --output {system.root}/pipeline"
    )
    paysentry(
        f"import-model --pipeline {system.root}/pipeline --name back"
        f" --model-folder {system.root}/back"
    )
    imported_model = ModelFolder(spark, f"{system.root}/back").load()
    assert collect_sorted_tuples(imported_model.terms) == collect_sorted_tuples(
        system.models.load().terms
    )


def test_train_resolves_columns_from_csv_header(spark, tiny_dir, tmp_path, capsys):
    columns = ["Fraud_Label", "Row_ID", *sorted(set(RAW_PAYMENT.names) - {"Timestamp"})]
    labelled_df = read_table(spark, tiny_dir, "labeled_payments").select(*columns)
    labelled_df.write.csv(f"{tmp_path}/csv", header=True, escape='"')
    command = f"train --input {tmp_path}/csv --model-folder {tmp_path}/model"
    with pytest.raises(SystemExit, match="lacks avg_transaction_amount_10m"):
        paysentry(command)
    paysentry(f"{command} --feature-set six")
    assert "weighted_recall" in capsys.readouterr().out
    assert (
        ModelFolder(spark, f"{tmp_path}/model").load().number_weights["risk_score"] > 0
    )


def test_stream_monitors_consume_raw_topic(spark, system):
    source_args = f"--source {system.root}/topics/{INCOMING_TOPIC} --once"
    paysentry(
        f"user-features {source_args} --progress {system.root}/p1 --output {system.root}/features"
    )
    paysentry(
        f"divert-late {source_args} --progress {system.root}/p2 --output {system.root}/split"
    )
    reader = spark.read.option("recursiveFileLookup", "true")
    input_count = system.topic(INCOMING_TOPIC).read().count()
    assert reader.parquet(f"{system.root}/split").count() == input_count
    assert (
        max(
            collect_sorted_values(
                reader.parquet(f"{system.root}/features"), "frame_rows"
            )
        )
        > 1
    )


def test_pipeline_stages_run_as_separate_commands(spark, system):
    root = system.root
    paysentry(
        f"score --source {root}/topics/{INCOMING_TOPIC} --alerts-topic {root}/scored --once"
        f" --model-folder {system.model_folder} --progress {root}/p1 --audit {root}/a1"
        " --standalone --fraud-threshold 0.3"
    )
    paysentry(
        f"load transactions --source {root}/scored --store {root}/store --once"
        f" --progress {root}/p2 --audit {root}/a2"
    )
    paysentry(f"compact transactions --store {root}/store --output {root}/compact")
    paysentry(f"compact transactions --store {root}/store")
    paysentry(f"repair --transactions {root}/compact --alerts {root}/alerts")
    loaded_df = transaction_store(spark, f"{root}/store").read()
    assert collect_sorted_tuples(
        transaction_store(spark, f"{root}/compact").read()
    ) == collect_sorted_tuples(loaded_df)
    alerted_ids = collect_sorted_values(
        alert_store(spark, f"{root}/alerts").read(), "transaction_id"
    )
    assert alerted_ids and alerted_ids == collect_sorted_values(
        loaded_df.filter("fraud_score > 0.3"), "transaction_id"
    )


def test_all_reports_run_against_stores(spark, tiny_dir, tmp_path):
    transaction_store(spark, f"{tmp_path}/t").adopt(
        stored_transactions(spark, tiny_dir)
    )
    alert_store(spark, f"{tmp_path}/a").adopt(stored_alerts(spark, tiny_dir))
    for name in REPORTS:
        paysentry(
            f"report {name} --transactions {tmp_path}/t --alerts {tmp_path}/a"
            f" --as-of 2024-01-31 --output {tmp_path}/{name}"
        )
    dashboard_rows = collect_rows(SnapshotTable(spark, f"{tmp_path}/dashboard").read())
    assert_same_rows(
        dashboard_rows, run_sql(tiny_dir, dashboard_sql.DASHBOARD_SNAPSHOT)
    )
    with pytest.raises(SystemExit, match="--alerts"):
        paysentry("report locations")
    with pytest.raises(SystemExit, match="no store"):
        paysentry(f"report locations --alerts {tmp_path}/mistyped")
