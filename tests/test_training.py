"""Test that training jobs approximate a converged reference model and split data correctly."""

import math
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from paysentry.model import categories
from paysentry.model.evaluation import holdout_report
from paysentry.model.pipelines import import_pipeline
from paysentry.model.registry import ModelFolder
from paysentry.model.splits import is_usable, split_by_transaction
from paysentry.model.training import deploy, fit_classifier
from paysentry.plans import messages, stream_scoring, training
from paysentry.plans.export import TEST_START, read_table, load_saved_model
from paysentry.plans.shared_sql import COMPLETE_PAYMENTS, HAS_NUMERIC_FEATURES
from paysentry.schemas import (
    CATEGORICAL_FEATURES,
    FEATURE_SETS,
    LABEL,
    NUMERIC_FEATURES,
    RAW_PAYMENT,
)
from tests.newton import NewtonFit, extract_labels, logistic, mean_loss, pairwise_auc
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
    running_ahead,
    collect_sorted_tuples,
    collect_sorted_values,
)

VALID_ROWS_SQL = (
    f"FROM labeled_payments WHERE fraud_label IN (0, 1) AND {HAS_NUMERIC_FEATURES}"
)


@pytest.fixture(scope="module")
def labelled(data_dir):
    return {row["row_id"]: row for row in run_sql(data_dir, "FROM labeled_payments")}


@pytest.fixture(scope="module")
def usable(data_dir):
    return run_sql(data_dir, VALID_ROWS_SQL)


@pytest.fixture(scope="module")
def timed(usable):
    return [row for row in usable if row["event_time"]]


@pytest.fixture(scope="module")
def records(spark, data_dir):
    return collect_rows(messages.read_training_csv(spark, data_dir))


@pytest.fixture(scope="module")
def result_of(spark, data_dir, large_dir):
    input_dirs = {
        training.train_lean_model: data_dir,
        training.train_with_rolling_features: data_dir,
        training.train_class_weighted: data_dir,
        training.fit_logistic_weights: data_dir,
        stream_scoring.train_deploy_score: data_dir,
        training.compare_feature_sets: large_dir,
        training.cross_validate_penalty: data_dir,
        training.daily_retrain_backtest: large_dir,
    }
    with running_ahead(spark, input_dirs) as futures:
        yield lambda job: futures[job].result()


def to_sorted_tuples(rows):
    return sorted(tuple(row.values()) for row in rows)


def filter_valid_rows(rows, numeric_cols):
    return [
        r
        for r in rows
        if r[LABEL] in (0, 1) and all(r[c] is not None for c in numeric_cols)
    ]


def get_training_rows(result, labeled_by_id):
    return [
        labeled_by_id[row["row_id"]] | row for row in result if row["split"] == "train"
    ]


def assert_loss_near_minimum(rows, numeric_cols, weights=None):
    min_loss = mean_loss(
        rows, NewtonFit(rows, numeric_cols, weights).scores(rows), weights
    )
    actual_loss = mean_loss(rows, [row["fraud_score"] for row in rows], weights)
    assert actual_loss == pytest.approx(min_loss, abs=0.002)


def assert_holdout_fraction(holdout_count, total):
    assert holdout_count / total == pytest.approx(0.2, abs=4 * 0.4 / math.sqrt(total))


def test_csv_training_reports_holdout_metrics(spark, data_dir, records, tmp_path):
    (report,) = collect_rows(
        training.train_fraud_model(spark, data_dir, model_folder=str(tmp_path))
    )
    valid_rows = filter_valid_rows(records, FEATURE_SETS["eight"])
    confusion_matrix_cols = [
        "true_positives",
        "false_positives",
        "false_negatives",
        "true_negatives",
    ]
    assert report["train_rows"] + report["test_rows"] == len(valid_rows)
    assert report["skipped_rows"] == len(records) - len(valid_rows)
    assert sum(report[col] for col in confusion_matrix_cols) == report["test_rows"]
    assert_holdout_fraction(report["test_rows"], len(valid_rows))
    reference_auc = pairwise_auc(
        valid_rows, NewtonFit(valid_rows, FEATURE_SETS["eight"]).scores(valid_rows)
    )
    assert report["roc_auc"] == pytest.approx(reference_auc, abs=0.08)
    assert set(ModelFolder(spark, tmp_path).load().number_weights) == set(
        FEATURE_SETS["eight"]
    )


def test_lean_model_minimizes_loss(result_of, labelled):
    result = result_of(training.train_lean_model)
    train_rows = get_training_rows(result, labelled)
    assert len(result) == len(
        filter_valid_rows(labelled.values(), FEATURE_SETS["five"])
    )
    assert all(row["prediction"] == (row["fraud_score"] > 0.5) for row in result)
    assert_holdout_fraction(len(result) - len(train_rows), len(result))
    assert_loss_near_minimum(train_rows, FEATURE_SETS["five"])


def test_rolling_model_uses_windows_spanning_train_and_test_splits(
    result_of, labelled, timed
):
    result = result_of(training.train_with_rolling_features)
    valid_rows = [row for row in timed if row["user_id"] is not None]
    assert len(result) == len(valid_rows)
    for row in result:
        source_row = labelled[row["row_id"]]
        amounts = [
            other["transaction_amount"]
            for other in valid_rows
            if other["user_id"] == source_row["user_id"]
            and 0
            <= (source_row["event_time"] - other["event_time"]).total_seconds()
            <= 600
        ]
        assert row["avg_transaction_amount_10m"] == pytest.approx(np.mean(amounts))
        assert (row["split"] == "train") == (source_row["event_time"] < TEST_START)
    assert_loss_near_minimum(get_training_rows(result, labelled), FEATURE_SETS["eight"])


def test_class_weighted_model_minimizes_weighted_loss(result_of, labelled):
    train_rows = get_training_rows(result_of(training.train_class_weighted), labelled)
    labels = extract_labels(train_rows)
    assert_loss_near_minimum(
        train_rows, NUMERIC_FEATURES, weights=1 / np.bincount(labels)[labels]
    )


def test_reported_weights_reproduce_reported_loss(result_of, usable):
    result = result_of(training.fit_logistic_weights)
    weights = {row["term"]: row["weight"] for row in result}
    margins = [
        weights["intercept"]
        + sum(weights[name] * row[name] for name in NUMERIC_FEATURES)
        + sum(
            weights[f"{name}={row[name]}"]
            for name in CATEGORICAL_FEATURES
            if row[name] is not None
        )
        for row in usable
    ]
    reference = NewtonFit(usable)
    assert len(result) == 1 + len(NUMERIC_FEATURES) + len(reference.values)
    assert result[0]["log_loss"] == pytest.approx(mean_loss(usable, logistic(margins)))
    assert result[0]["log_loss"] < mean_loss(usable, reference.scores(usable)) + 0.002
    assert 1 <= result[0]["iterations"] <= 50


def test_deployed_model_stream_scores_match_reference(result_of, data_dir, usable):
    published = result_of(stream_scoring.train_deploy_score)
    scores_by_id = {row["message_id"]: row["fraud_score"] for row in published}
    payments = run_sql(data_dir, f"FROM {COMPLETE_PAYMENTS}")
    reference = NewtonFit(usable)
    assert set(scores_by_id) == {row["message_id"] for row in payments}
    in_vocab = [
        r
        for r in payments
        if all((c, r[c]) in reference.values for c in CATEGORICAL_FEATURES)
    ]
    score_diffs = reference.scores(in_vocab) - [
        scores_by_id[row["message_id"]] for row in in_vocab
    ]
    assert np.abs(score_diffs).mean() < 0.005


@pytest.fixture(
    params=[("large_dir", 0.01), ("data_dir", 0.08)], ids=["many rows", "few rows"]
)
def experiment(request, spark, result_of, large_dir):
    """Return an input directory, its ROC AUC tolerance against the reference, and a job runner."""
    fixture_name, tolerance = request.param
    input_dir = request.getfixturevalue(fixture_name)
    run_job = (
        result_of
        if input_dir == large_dir
        else lambda job: collect_rows(job(spark, input_dir))
    )
    return input_dir, tolerance, run_job


def test_feature_sets_are_compared_on_the_same_records(spark, experiment):
    input_dir, tolerance, run_job = experiment
    records = collect_rows(messages.read_training_csv(spark, input_dir))
    valid_rows = [
        r for r in filter_valid_rows(records, FEATURE_SETS["eight"]) if r["event_time"]
    ]
    train_rows = [row for row in valid_rows if row["event_time"] < TEST_START]
    test_rows = [row for row in valid_rows if row["event_time"] >= TEST_START]
    result = to_sorted_tuples(run_job(training.compare_feature_sets))
    assert [row[0] for row in result] == sorted(FEATURE_SETS)
    for name, train_count, test_count, loss, auc in result:
        reference = NewtonFit(train_rows, FEATURE_SETS[name])
        assert (train_count, test_count) == (len(train_rows), len(test_rows))
        assert loss == pytest.approx(
            mean_loss(train_rows, reference.scores(train_rows)), abs=0.002
        )
        assert auc == pytest.approx(
            pairwise_auc(test_rows, reference.scores(test_rows)), abs=tolerance
        )


def test_cross_validation_reports_loss_per_fold(result_of, timed):
    result = to_sorted_tuples(result_of(training.cross_validate_penalty))
    assert [row[:2] for row in result] == list(product(range(-4, 0), range(3)))
    total_loss = Counter()
    for exponent, fold, train_count, test_count, loss, _ in result:
        test_rows = [row for row in timed if row["event_time"].day % 3 == fold]
        train_rows = [row for row in timed if row["event_time"].day % 3 != fold]
        reference = NewtonFit(train_rows, penalty=10.0**exponent)
        assert (train_count, test_count) == (len(train_rows), len(test_rows))
        assert loss == pytest.approx(
            mean_loss(test_rows, reference.scores(test_rows)), abs=0.002
        )
        total_loss[exponent] += loss
    assert {row[0] for row in result if row[-1]} == {
        min(total_loss, key=total_loss.get)
    }


def test_backtest_trains_on_earlier_days_only(spark, experiment):
    input_dir, tolerance, run_job = experiment
    valid_rows = run_sql(input_dir, f"{VALID_ROWS_SQL} AND event_time IS NOT NULL")
    result = to_sorted_tuples(run_job(training.daily_retrain_backtest))
    labeled_df = read_table(spark, input_dir, "labeled_payments")
    margins = dict(
        collect_sorted_tuples(
            load_saved_model(spark, input_dir).score(labeled_df), "row_id", "margin"
        )
    )
    assert [row[0] for row in result] == sorted(
        {r["event_time"].date() for r in valid_rows}
    )[-5:]
    for day, train_count, test_count, deployed_auc, retrained_auc in result:
        train_rows = [row for row in valid_rows if row["event_time"].date() < day]
        test_rows = [row for row in valid_rows if row["event_time"].date() == day]
        reference_auc = pairwise_auc(test_rows, NewtonFit(train_rows).scores(test_rows))
        assert (train_count, test_count) == (len(train_rows), len(test_rows))
        assert deployed_auc == pytest.approx(
            pairwise_auc(test_rows, [margins[r["row_id"]] for r in test_rows])
        )
        assert retrained_auc == pytest.approx(reference_auc, abs=tolerance)


def test_split_groups_by_transaction_regardless_of_partitioning(spark, data_dir):
    result = collect_rows(training.train_test_split(spark, data_dir))
    splits_by_key = defaultdict(set)
    for row in result:
        group_key = (
            row["row_id"] if row["transaction_id"] is None else row["transaction_id"]
        )
        splits_by_key[group_key].add(row["split"])
    assert all(len(splits) == 1 for splits in splits_by_key.values())
    assert_holdout_fraction(
        sum(splits == {"test"} for splits in splits_by_key.values()), len(splits_by_key)
    )
    repartitioned_df = read_table(spark, data_dir, "labeled_payments").repartition(5)
    actual = collect_sorted_tuples(
        split_by_transaction(repartitioned_df, "row_id"), "row_id", "split"
    )
    assert actual == sorted((row["row_id"], row["split"]) for row in result)


@pytest.fixture
def awkward(spark, awkward_dir):
    return read_table(spark, awkward_dir, "labeled_payments").filter(is_usable())


@pytest.mark.usefixtures("spread_out")
def test_vocabulary_too_large_to_inline_is_joined(awkward, monkeypatch):
    monkeypatch.setattr(categories, "INLINE_ROWS", 1)
    scored_df = fit_classifier(awkward).model.score(awkward)
    assert "Join" in get_physical_plan(scored_df)
    assert_loss_near_minimum(collect_rows(scored_df), NUMERIC_FEATURES)


def test_weights_are_finite_with_single_class_and_null_categories(awkward):
    null_categories = dict.fromkeys(CATEGORICAL_FEATURES, F.lit(None).cast("string"))
    model = fit_classifier(
        awkward.filter("fraud_label = 0").withColumns(null_categories)
    ).model
    assert all(
        math.isfinite(weight) for weight in collect_sorted_values(model.terms, "weight")
    )
    assert max(collect_sorted_values(model.score(awkward), "fraud_score")) < 1e-9


def test_saving_replaces_current_model_unless_training_data_is_empty(
    spark, awkward, tiny_dir, tmp_path
):
    registry = ModelFolder(spark, tmp_path)
    first_version = registry.save(load_saved_model(spark, tiny_dir, "lean"))
    ModelFolder(spark, tmp_path).save(load_saved_model(spark, tiny_dir, "deployed"))
    with pytest.raises(ValueError, match="no usable rows"):
        deploy(awkward.limit(0), NUMERIC_FEATURES, registry, "empty")
    assert (registry.load().name, registry.load(first_version).name) == (
        "deployed",
        "lean",
    )


def test_imported_pipeline_matches_mllib_scores_and_metrics(spark, tiny_dir, tmp_path):
    valid_df = (
        read_table(spark, tiny_dir, "labeled_payments")
        .filter(is_usable())
        .replace("", None)
    )
    raw_df = valid_df.withColumnsRenamed(
        {name.lower(): name for name in RAW_PAYMENT.names}
    )
    stages = [
        StringIndexer(inputCol="Location", outputCol="place", handleInvalid="keep"),
        StringIndexer(
            inputCols=["Card_Type"], outputCols=["card"], handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=["place", "card"], outputCols=["places", "cards"]),
        VectorAssembler(
            inputCols=["Risk_Score", "places", "Card_Age", "cards"], outputCol="x"
        ),
        LogisticRegression(featuresCol="x", labelCol=LABEL, maxIter=5),
    ]
    pipeline = Pipeline(stages=stages).fit(raw_df)
    pipeline.save(str(tmp_path / "pipeline"))
    predictions_df = pipeline.transform(raw_df)

    scored_df = import_pipeline(spark, str(tmp_path / "pipeline"), "imported").score(
        valid_df
    )
    expected_df = predictions_df.select(
        "row_id", vector_to_array("probability")[1].alias("fraud_score")
    )
    assert_same_rows(
        collect_rows(scored_df.select("row_id", "fraud_score")),
        collect_rows(expected_df),
    )

    (report,) = collect_rows(holdout_report(scored_df))
    evaluators = {
        "roc_auc": BinaryClassificationEvaluator(numBins=0),
        "weighted_precision": MulticlassClassificationEvaluator(
            metricName="weightedPrecision"
        ),
        "weighted_recall": MulticlassClassificationEvaluator(
            metricName="weightedRecall"
        ),
    }
    for name, evaluator in evaluators.items():
        assert report[name] == pytest.approx(
            evaluator.setLabelCol(LABEL).evaluate(predictions_df)
        )
