"""Running totals and trailing windows match brute-force results regardless of partitioning."""

import math
import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import partial

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paysentry.functions.arrival_sums import sum_earlier_arrivals
from paysentry.operators import frames
from paysentry.operators.features import (
    rolling_features_sql,
    with_frames,
    with_rolling_features,
)
from paysentry.operators.frames import WindowFrame
from paysentry.operators.ordered import Slices, with_row_number, with_running_aggregates
from paysentry.plans.export import TABLES, read_table
from paysentry.schemas import LONG, ROLLING_FEATURES, TEXT, TIME, build_schema
from paysentry.sources.tables import create_local_dataframe
from tests.support import (
    at,
    get_physical_plan,
    table,
    collect_sorted_tuples,
    collect_sorted_values,
)


@pytest.mark.usefixtures("spread_out")
def test_running_totals_carry_across_slices(spark):
    choice = random.Random(1).choice
    rows = [
        (choice(["hot", "hot", "a", "", None]), n, choice([None, -3, 5, 8]))
        for n in range(300)
    ]
    df = create_local_dataframe(
        spark, rows, build_schema(group=TEXT, n=LONG, value=LONG)
    )
    value = F.col("value")
    result_df = with_running_aggregates(
        df, ["n"], ["group"], sums={"sum": value}, maxima={"max": value}
    )
    expected = []
    for group, n, _ in rows:
        window_values = [v for g, _, v in rows[: n + 1] if g == group and v is not None]
        expected.append(
            (n, sum(window_values), max(window_values))
            if window_values
            else (n, None, None)
        )
    assert collect_sorted_tuples(result_df, "n", "sum", "max") == expected


@pytest.mark.usefixtures("spread_out")
def test_hot_key_is_split_into_balanced_partitions(spark):
    slices = Slices(
        spark.range(8_000).withColumn("group", F.lit("hot")), ["group", "id"]
    )
    sizes_df = slices.one_per_task(slices.rows).groupBy(F.spark_partition_id()).count()
    assert (
        len(collect_sorted_values(sizes_df, "count")) == 8
        and max(collect_sorted_values(sizes_df, "count")) < 1_600
    )


@pytest.mark.usefixtures("spread_out")
def test_row_number_orders_and_partitions_by_timestamp_across_slices(spark):
    # Daylight saving time ends in the session time zone during this range.
    start = datetime(2024, 11, 3, 3, tzinfo=UTC)
    offsets = [timedelta(minutes=30 * (n // 2), microseconds=n % 2) for n in range(12)]
    timestamps = [None, *(start + offset for offset in offsets)]
    rows = [(timestamp, n) for timestamp in timestamps for n in range(20)]
    df = create_local_dataframe(spark, rows[::-1], build_schema(moment=TIME, n=LONG))
    global_rank_df = with_row_number(df, "rank", ["moment", "n"])
    partitioned_rank_df = with_row_number(df, "rank", ["n"], partition_by=["moment"])
    assert collect_sorted_tuples(global_rank_df) == [
        (*row, rank) for rank, row in enumerate(rows, start=1)
    ]
    assert collect_sorted_tuples(partitioned_rank_df) == [
        (timestamp, n, n + 1) for timestamp, n in rows
    ]


@pytest.fixture(params=["blocks", "crowded", "all crowded", "one window"])
def add_features(request, monkeypatch):
    """Return a function that adds rolling features, parametrized over each execution strategy."""
    if request.param == "one window":
        return rolling_features_sql
    if "crowded" in request.param:
        monkeypatch.setattr(frames, "small_task_rows", lambda _: 1)
    if request.param == "all crowded":
        monkeypatch.setattr(frames, "MAX_LISTED_KEYS", 0)
    return partial(with_rolling_features, row_id="arrival_seq")


def test_frame_boundaries_nulls_and_huge_amounts(spark, add_features):
    cases = [
        # user, second, amount, risk, expected mean, expected high-risk count
        ("a", -600, 10.0, 0.70, 10.0, 0),
        ("a", 0, 20.0, 0.75, 30.0, 1),
        ("a", 0.9, 60.0, 0.10, 30.0, 1),
        ("a", 1, 40.0, 0.90, 40.0, 2),
        ("a", 602, None, None, 0.0, 0),
        ("A", 0, 5.0, 0.74, 5.0, 0),
        ("A", None, 7.0, 0.80, 8.0, 1),
        ("A", None, 9.0, 0.10, 8.0, 1),
        (None, 5, 1e300, 0.0, 1e300, 0),
        (None, 700, 1e9, 0.0, 1e9, 0),
        (None, 1400, 0.01, 0.0, 0.01, 0),
        (None, 1401, 0.03, 0.0, 0.02, 0),
    ]
    rows = [
        {
            "arrival_seq": arrival_seq,
            "user_id": user,
            "event_time": None if second is None else at(second),
            "transaction_amount": amount,
            "risk_score": risk,
        }
        for arrival_seq, (user, second, amount, risk, *_) in enumerate(cases)
    ]
    features_df = add_features(table(spark, TABLES["payments"], rows))
    result = collect_sorted_tuples(features_df, "arrival_seq", *ROLLING_FEATURES)
    assert [row[1:] for row in result] == [
        pytest.approx(case[4:], rel=1e-12) for case in cases
    ]


def test_rolling_mean_is_unaffected_by_amounts_outside_frame(spark, add_features):
    rng = random.Random(0)
    payments = [("a", 5, 1e30), ("a", 700, 3e9), ("a", 1400, 1e10)]
    payments += [("b", 0, 1e308), ("b", 601, 1e308)]
    seconds = rng.choices(range(-9_000, 9_000), k=200)
    payments += [("c", second, 10 ** rng.uniform(-2, 40)) for second in seconds]
    rows = [
        {
            "arrival_seq": n,
            "user_id": user,
            "event_time": at(second),
            "transaction_amount": amount,
        }
        for n, (user, second, amount) in enumerate(payments)
    ]
    features_df = add_features(table(spark, TABLES["payments"], rows))
    for arrival_seq, mean in collect_sorted_tuples(
        features_df, "arrival_seq", "avg_transaction_amount_10m"
    ):
        user, second, _ = payments[arrival_seq]
        window_amounts = [
            amount for u, s, amount in payments if u == user and 0 <= second - s <= 600
        ]
        assert mean == pytest.approx(
            math.fsum(window_amounts) / len(window_amounts), rel=1e-14
        )


@pytest.mark.usefixtures("spread_out")
def test_duplicate_payments_are_distributed_across_partitions(spark):
    is_duplicate = F.col("id") % 3 == 0
    payments_df = spark.range(30_000).select(
        F.col("id").alias("arrival_seq"),
        F.when(is_duplicate, "hot")
        .otherwise(F.col("id").cast("string"))
        .alias("user_id"),
        F.timestamp_seconds(F.when(is_duplicate, 0).otherwise(F.col("id"))).alias(
            "event_time"
        ),
        F.lit(2.0).alias("transaction_amount"),
        F.lit(0.9).alias("risk_score"),
    )
    features_df = with_rolling_features(payments_df, "arrival_seq")
    partition_ids_df = features_df.select(
        "failed_transaction_count_10m", F.spark_partition_id()
    )
    duplicates_per_partition = Counter(
        partition_id
        for count, partition_id in collect_sorted_tuples(partition_ids_df)
        if count == 10_000
    )
    assert (
        duplicates_per_partition.total() == 10_000
        and max(duplicates_per_partition.values()) < 3_000
    )


def generate_payments(spark, num_rows, user_col, seconds_col):
    """Generate payments with a fixed amount and risk, using the given user and time expressions."""
    return spark.range(num_rows).select(
        "id",
        user_col.cast("string").alias("user_id"),
        F.timestamp_seconds(seconds_col).alias("event_time"),
        F.lit(2.0).alias("transaction_amount"),
        F.lit(0.9).alias("risk_score"),
    )


@pytest.fixture
def largest_block(monkeypatch):
    """Return a function that reports the row count of the largest block sorted so far."""
    captured_dfs = []
    original_with_sums = frames._with_sums
    monkeypatch.setattr(
        frames,
        "_with_sums",
        lambda df, *args: captured_dfs.append(df) or original_with_sums(df, *args),
    )
    return lambda: max(
        n
        for df in captured_dfs
        for n in collect_sorted_values(df.groupBy("_digest").count(), "count")
    )


def test_partition_size_stays_bounded_as_input_grows(spark):
    def get_max_partition_size(num_rows):
        payments_df = generate_payments(spark, num_rows, F.col("id"), F.col("id"))
        windowed_df = with_frames(payments_df, "id", {"day": WindowFrame(86_400)})
        return max(
            collect_sorted_values(
                windowed_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        )

    num_rows = 125_000 * spark.sparkContext.defaultParallelism
    assert get_max_partition_size(3 * num_rows) < 1.2 * get_max_partition_size(num_rows)


@pytest.mark.usefixtures("spread_out")
def test_hot_key_block_has_one_row_per_second(spark, largest_block):
    payments_df = generate_payments(spark, 5_000, F.lit("hot"), F.col("id") % 50)
    windowed_df = with_frames(payments_df, "id", {"day": WindowFrame(86_400)})
    counts = collect_sorted_tuples(windowed_df, "id", "day.payments")
    assert counts == [(n, 100 * (n % 50 + 1)) for n in range(5_000)]
    assert largest_block() == 50


@pytest.mark.usefixtures("spread_out")
def test_hot_key_block_size_is_independent_of_batch_count(spark, largest_block):
    payments_df = generate_payments(spark, 5_000, F.lit("hot"), F.col("id") % 50)
    batched_df = payments_df.withColumn(
        "batch_no", F.nullif(F.floor(F.col("id") / 100), F.lit(0))
    )
    window_frames = {
        "full": WindowFrame(600),
        "batch": WindowFrame(600, within=["batch_no"]),
        "short": WindowFrame(0),
    }
    windowed_df = with_frames(batched_df, "id", window_frames)
    counts = collect_sorted_tuples(
        windowed_df,
        "id",
        *(F.col(name)["payments"].alias(name) for name in window_frames),
    )
    assert counts == [
        (n, 100 * (n % 50 + 1), 2 * (n % 50 + 1), 100) for n in range(5_000)
    ]
    assert largest_block() == 50


def test_all_frames_share_one_shuffle(spark, tiny_dir):
    payments_df = read_table(spark, tiny_dir, "payments")
    window_frames = {
        "short": WindowFrame(600, within=["device_type"]),
        "long": WindowFrame(86_400),
    }
    assert (
        get_physical_plan(with_frames(payments_df, "arrival_seq", window_frames)).count(
            "Exchange"
        )
        == 1
    )


@given(
    st.lists(
        st.tuples(st.sampled_from("ab"), st.integers(-30, 30), st.integers(-9, 9)),
        max_size=60,
    ),
    st.integers(1, 25),
)
@settings(deadline=None, database=None)
def test_arrival_sums_are_independent_of_chunk_size(arrivals, chunk_rows):
    arrivals.sort(key=lambda arrival: arrival[0])
    pdf = pd.DataFrame(arrivals, columns=["user_id", "second", "value"]).assign(
        arrival_seq=range(len(arrivals)), is_payment=True, needed_from=-100
    )
    chunks = (
        pdf[start : start + chunk_rows] for start in range(0, len(pdf), chunk_rows)
    )
    sums = [
        v
        for chunk in sum_earlier_arrivals(chunks, ["value"], 20)
        for v in chunk["value"]
    ]
    assert sums == [
        sum(
            value
            for u, s, value in arrivals[: n + 1]
            if u == user and 0 <= second - s <= 20
        )
        for n, (user, second, _) in enumerate(arrivals)
    ]
