"""Model scores are consistent across pipeline import/export and category lookup strategies."""

import re

import pytest
from pyspark.sql import functions as F

from paysentry.model import categories
from paysentry.model.encoding import FeatureEncoder, non_zero_entries
from paysentry.model.logistic import FraudModel
from paysentry.model.splits import is_usable, split_at_random
from paysentry.plans import training
from paysentry.plans.export import read_table, load_saved_model, restore_training_files
from paysentry.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from paysentry.sources.training_files import parse_training_lines, read_training_csv
from tests.newton import NewtonFit
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
)


def get_shuffle_keys(df):
    plan = re.sub(r"#\d+", "", get_physical_plan(df))
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)


def test_imported_model_matches_pipeline_and_converged_fit(spark, data_dir):
    result = collect_rows(training.import_saved_pipeline(spark, data_dir))
    scores = {row["arrival_seq"]: row for row in result}
    training_rows = collect_rows(
        read_table(spark, data_dir, "labeled_payments").filter(is_usable())
    )
    known_categories = {
        (name, row[name])
        for row in training_rows
        for name in CATEGORICAL_FEATURES
        if row[name] is not None
    }
    payments = run_sql(data_dir, "FROM payments")
    known_category_rows = []
    assert len(scores) == len(payments)
    for payment in payments:
        row = scores[payment["arrival_seq"]]
        if any(payment[name] is None for name in NUMERIC_FEATURES):
            assert (row["fraud_score"], row["pipeline_score"], row["fraud_flag"]) == (
                None,
                None,
                0,
            )
            continue
        assert row["fraud_score"] == pytest.approx(row["pipeline_score"], abs=1e-9)
        if all(
            (name, payment[name]) in known_categories for name in CATEGORICAL_FEATURES
        ):
            known_category_rows.append(payment | row)
    score_diffs = NewtonFit(training_rows).scores(known_category_rows) - [
        row["fraud_score"] for row in known_category_rows
    ]
    assert abs(score_diffs).mean() <= 0.005


def test_exported_pipelines_match_model_scores(spark, data_dir):
    records_df = parse_training_lines(read_table(spark, data_dir, "training_lines"))
    expected = []
    for name in ("deployed", "lean", "rolling"):
        scored_df = (
            load_saved_model(spark, data_dir, name)
            .score(records_df)
            .dropna(subset="fraud_score")
        )
        expected += [
            {
                "model_name": name,
                "line_id": line_id,
                "fraud_score": score,
                "prediction": int(score > 0.5),
            }
            for line_id, score in collect_sorted_tuples(
                scored_df, "line_id", "fraud_score"
            )
        ]
    assert_same_rows(
        collect_rows(training.export_saved_models(spark, data_dir)), expected
    )


@pytest.mark.usefixtures("spread_out")
def test_high_cardinality_lookup_uses_broadcast_or_salted_join(
    spark, tiny_dir, monkeypatch
):
    payments_df = read_table(spark, tiny_dir, "payments")
    base_model = load_saved_model(spark, tiny_dir)
    extra_terms_df = spark.range(3_000).select(
        F.lit("location"), F.concat(F.lit("town "), "id"), F.lit(1.0)
    )
    expected = collect_rows(
        base_model.score(payments_df).select("arrival_seq", "fraud_score")
    )

    scored_df = FraudModel("large", base_model.terms.union(extra_terms_df)).score(
        payments_df
    )
    assert get_physical_plan(scored_df).count(
        "BroadcastHashJoin"
    ) == 1 and not get_shuffle_keys(scored_df)
    assert_same_rows(
        collect_rows(scored_df.select("arrival_seq", "fraud_score")), expected
    )

    monkeypatch.setattr(categories, "MAX_BROADCAST_BYTES", 0)
    scored_df = FraudModel("huge", base_model.terms.union(extra_terms_df)).score(
        payments_df
    )
    assert get_shuffle_keys(scored_df)[0] == "location, _salt"
    assert_same_rows(
        collect_rows(scored_df.select("arrival_seq", "fraud_score")), expected
    )


def test_feature_vectors_match_for_inline_and_join_lookups(
    spark, tiny_dir, monkeypatch
):
    training_df = read_table(spark, tiny_dir, "labeled_payments").filter(is_usable())

    def collect_vector_entries():
        vectors_df = FeatureEncoder(training_df).with_vectors(
            training_df, NUMERIC_FEATURES
        )
        return collect_sorted_tuples(
            vectors_df, "row_id", *non_zero_entries(F.col("features")).values()
        )

    expected = collect_vector_entries()
    monkeypatch.setattr(categories, "INLINE_ROWS", 5)
    assert collect_vector_entries() == expected


def test_random_split_is_independent_of_partitioning(spark, tiny_dir):
    records_df = read_training_csv(spark, restore_training_files(spark, tiny_dir))
    first_row_df = records_df.orderBy(*records_df.columns).limit(1)
    records_df = records_df.union(
        first_row_df.select(F.inline(F.array_repeat(F.struct("*"), 300)))
    )
    original, repartitioned = (
        collect_sorted_tuples(split_at_random(df))
        for df in (records_df, records_df.repartition(7))
    )
    assert original == repartitioned and len(original) == records_df.count()
    assert sum(row[-1] == "test" for row in original) == pytest.approx(
        len(original) / 5, rel=0.3
    )
