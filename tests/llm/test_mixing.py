"""Tests that data mixing meets per-source targets and follows the curriculum schedules."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from paysentry.llm import queries
from paysentry.llm.mixing import (
    plan_curriculum,
    assign_schedules_round_robin,
    order_for_training,
)
from paysentry.schemas import DOUBLE, TEXT, build_schema
from paysentry.sources.tables import create_local_dataframe
from tests.llm.support import (
    documents,
    edge_case_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_rows, run_sql, spreading_out, collect_sorted_tuples


def make_schedules(spark, *rows):
    return create_local_dataframe(
        spark, rows, build_schema(source=TEXT, weights=ArrayType(DOUBLE))
    )


def redistribute_capped_targets(sizes, weights):
    """Iteratively cap each source's target at twice its size and redistribute the excess."""
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        remaining_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            s: remaining_budget * weights[s] / remaining_weight
            for s in sizes
            if s not in capped
        }
        newly_capped = {
            s: 2 * sizes[s] for s, target in targets.items() if target > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.mark.usefixtures("without_python")
def test_query_meets_redistributed_targets(spark, data_dir):
    rows = collect_rows(queries.curriculum_mix(spark, data_dir))
    docs = run_sql(data_dir, "SELECT doc_id, source, text FROM documents")
    word_counts = {doc["doc_id"]: len(split_words(doc["text"])) for doc in docs}
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += word_counts[doc["doc_id"]]
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))}
    assert sorted((row["doc_id"], row["size"]) for row in rows) == sorted(
        word_counts.items()
    )
    for source, target in redistribute_capped_targets(sizes, weights).items():
        source_rows = [row for row in rows if row["source"] == source]
        assert all(row["source_size"] == sizes[source] for row in source_rows)
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert all(
            row["taken"] in (0, row["size"], 2 * row["size"]) for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(r["size"] for r in source_rows) / 2
        )


def test_training_order_follows_source_schedules(spark):
    source = F.when(F.col("id") % 2 == 0, "fading").otherwise("late").alias("source")
    docs = spark.range(4_000).select(F.col("id").alias("doc_id"), source)
    weights = {"fading": [6.0, 2.0, 2.0], "late": [0.0, 0.0, 12.0]}
    schedules_df = make_schedules(spark, *weights.items())
    with spreading_out(spark):
        ordered_rows = order_for_training(
            docs.repartition(5), schedules_df, size=F.lit(10)
        ).collect()

    progress = np.linspace(0, 1, 100_001)
    cum_weights = {
        s: np.interp(progress, [0, 0.5, 1], w).cumsum() for s, w in weights.items()
    }
    scale = len(ordered_rows) / sum(cum_weights.values())[-1]
    expected_counts = np.interp(
        np.arange(len(ordered_rows)) + 1,
        sum(cum_weights.values()) * scale,
        cum_weights["late"] * scale,
    )
    actual_counts = np.cumsum([row.source == "late" for row in ordered_rows])
    assert (
        len(ordered_rows) == 6_000
        and np.abs(actual_counts - expected_counts).max() <= 1.5
    )

    curriculum_df = plan_curriculum(docs, schedules_df, size=F.lit(10))
    doc_positions = collect_sorted_tuples(
        curriculum_df.select(F.explode("positions"), "doc_id")
    )
    assert [doc_id for _, doc_id in doc_positions] == [
        row.doc_id for row in ordered_rows
    ]
    assert all(
        abs(position - 10 * n - 5) <= 10
        for n, (position, _) in enumerate(doc_positions)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (1, "no schedule", "aa", "other"),
        (2, "", "aa", "wordless"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    schedules_df = make_schedules(
        spark, *((name, [1.0, 1.0]) for name in ("web", None, "wordless", "absent"))
    )
    curriculum_df = plan_curriculum(docs, schedules_df, budget=9)
    assert set(curriculum_df.columns) == {*docs.columns, "source_size"}
    actual = collect_rows(curriculum_df)
    assert len(actual) == len(rows)
    for row in actual:
        assert row["size"] == len(split_words(row["text"]))
        assert row["taken"] == (0 if row["source"] == "other" else 2 * row["size"])
    mixed_df = order_for_training(docs, schedules_df, budget=9)
    assert (
        mixed_df.columns == docs.columns
        and collect_sorted_tuples(mixed_df, "size") == [("extra",)] * 16
    )


def test_assigns_schedules_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "é", "B", "", "b"]
    docs = documents(
        spark, [(n, "x", "aa", source) for n, source in enumerate(sources)]
    )
    schedules = dict(
        collect_sorted_tuples(
            assign_schedules_round_robin(docs, [(1, 1), (2, 2), (3, 3)])
        )
    )
    assert [schedules[source][0] for source in ["", "B", "b", "é", None]] == [
        1,
        2,
        3,
        1,
        2,
    ]


def test_empty_input_and_invalid_schedules(spark):
    docs = documents(spark, [])
    assert order_for_training(
        docs, assign_schedules_round_robin(docs, queries.SCHEDULES)
    ).isEmpty()
    for rows in ([("a", [1.0, -1.0])], [("a", [1.0, 1.0])] * 2, [("a", None)]):
        with pytest.raises(ValueError, match="one schedule"):
            plan_curriculum(docs, make_schedules(spark, *rows))
