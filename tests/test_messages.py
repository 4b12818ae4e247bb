"""Tests for message and CSV parsing and serialization. Malformed inputs are synthetic."""

import csv
import json
from datetime import UTC, datetime

import pytest

from paysentry.operators.messages import (
    decode_scored,
    is_complete,
    normalize_scored,
    parse_transactions,
)
from paysentry.plans import messages
from paysentry.plans.export import read_table
from paysentry.schemas import (
    DOUBLE,
    INT,
    MESSAGE,
    SCORED_PAYMENT,
    TEXT,
    TRAINING_RECORD,
    build_schema,
)
from paysentry.sources.tables import create_local_dataframe
from paysentry.sources.training_files import read_training_csv, write_training_files
from tests.support import (
    assert_same_rows,
    at,
    get_physical_plan,
    collect_rows,
    run_sql,
    table,
    collect_sorted_tuples,
)


def decoded(spark, decode, payloads):
    rows = [
        {"message_id": message_id, "received_at": at(-1), "payload": payload}
        for message_id, payload in enumerate(payloads)
    ]
    return collect_rows(decode(table(spark, MESSAGE, rows)).orderBy("message_id"))


def decode_field_values(spark, decode, field, values, column=None):
    rows = decoded(spark, decode, [json.dumps({field: value}) for value in values])
    return [row[column or field.lower()] for row in rows]


@pytest.mark.parametrize("decode", [parse_transactions, decode_scored])
def test_payload_must_be_single_valid_json_object(spark, decode):
    valid = [
        '{"User_ID":"a"}',
        ' {\n"User_ID" : "\\u0061"}\n',
        '{"Location":"}","User_ID":"a"}',
        '{"Card_Age":{"User_ID":"z"},"User_ID":"a"}',
        '{"User_ID":"a","user_id":"z","More":{"User_ID":"z"}}',
    ]
    invalid = [
        None,
        "",
        " ",
        "null",
        "ping",
        '[{"User_ID":"a"}]',
        "{'User_ID':'a'}",
        '{"Card_Age":1.5,"User_ID":"a"',
        '{"Risk_Score":NaN,"User_ID":"a"}',
        '{"User_ID":"a"} and more',
        '{"User_ID":"a"}{"User_ID":"b"}',
        '{"User_ID":"a"},{"User_ID":"b"}',
        '{"User_ID":"a"}]',
    ]
    actual = [
        (row["is_object"], row["user_id"])
        for row in decoded(spark, decode, valid + invalid)
    ]
    assert actual == [(True, "a")] * len(valid) + [(False, None)] * len(invalid)


def test_only_scored_messages_accept_numeric_strings(spark):
    amounts = [1.5, 2, "2.5", "1e2", "NaN", "1f", "1e999", "", True, [1]]
    raw = decode_field_values(spark, parse_transactions, "Transaction_Amount", amounts)
    scored = decode_field_values(spark, decode_scored, "Transaction_Amount", amounts)
    assert raw == [1.5, 2.0] + [None] * 8
    assert scored == [1.5, 2.0, 2.5, 100.0] + [None] * 6


def test_invalid_integers_parse_as_null(spark):
    values = [1, "1", 1.5, 2**40, False]
    assert (
        decode_field_values(spark, parse_transactions, "Card_Age", values)
        == [1] + [None] * 4
    )
    assert (
        decode_field_values(spark, decode_scored, "fraud_flag", values)
        == [1, 1] + [None] * 3
    )


def test_string_field_preserves_non_string_values_as_json(spark):
    actual = decode_field_values(
        spark, parse_transactions, "User_ID", [17, True, {"a": [1]}]
    )
    assert actual == ["17", "true", '{"a":[1]}']


def test_raw_timestamps_apply_utc_offset(spark):
    cases = {
        "2024-01-30": at(0),
        " 2024-01-30 00:00:05\t": at(5),
        "2024-01-30T00:00:05.1234567Z": at(5.123456),
        "2024-01-30 05:30:05+05:30": at(5),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
        "2024-01-30T00:00": None,
        "2024-02-30": None,
        "2024-01-30 24:00:00": None,
        "2024-1-30": None,
        "now": None,
    }
    actual = decode_field_values(
        spark, parse_transactions, "Timestamp", cases, "event_time"
    )
    assert actual == list(cases.values())


def test_scored_timestamps_ignore_offset_or_fall_back_to_received_at(spark):
    fallback = (at(-1), "none")
    cases = {
        "\t2024-01-30 00:00:05\n": (at(5), "space"),
        "2024-01-30T00:01": (at(60), "iso"),
        "2024-01-30T00:00:05.000001": (at(5.000001), "iso"),
        "2024-01-30T00:00:05.250-03:00": (at(5.25), "offset"),
        "2024-01-30": fallback,
        "2024-01-30 00:00:05.250": fallback,
        "2024-01-30T00:00:05Z": fallback,
        "2024-01-30 00:61:00": fallback,
        "": fallback,
    }
    rows = decoded(
        spark, normalize_scored, [json.dumps({"event_time": text}) for text in cases]
    )
    assert [(row["event_time"], row["time_layout"]) for row in rows] == list(
        cases.values()
    )


def test_filtering_decoded_fields_does_not_reparse_json(spark, tiny_dir):
    parsed_df = parse_transactions(read_table(spark, tiny_dir, "raw_messages"))
    filtered_plan = get_physical_plan(parsed_df.filter(is_complete()))
    assert filtered_plan.count("from_json") == get_physical_plan(parsed_df).count(
        "from_json"
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_republished_messages_decode_to_stored_rows(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = {}
    for row in run_sql(folder, "FROM stored_transactions"):
        row["event_time"] = row["event_time"].strftime("%F %T")
        fields = [
            (name, row[name.lower()])
            for name in SCORED_PAYMENT.names
            if row[name.lower()] is not None
        ]
        for topic in ["all_transactions"] + ["fraud_alerts"] * (row["fraud_flag"] == 1):
            expected[topic, row["transaction_id"]] = (
                fields,
                row["event_time"],
                len(fields),
            )
    published = collect_sorted_tuples(messages.republish_scored_messages(spark, folder))
    assert len(published) == len(expected)
    for topic, transaction_id, payload, *summary in published:
        assert (list(json.loads(payload).items()), *summary) == expected[
            topic, transaction_id
        ]


def test_training_csv_parsing_matches_python_csv_module(spark, data_dir):
    def parse_timestamp(text):
        return datetime.fromisoformat(text).replace(tzinfo=UTC)

    def parse_field(field, text):
        name = "event_time" if field.name == "Timestamp" else field.name.lower()
        default_parser = parse_timestamp if name == "event_time" else str
        parser = {DOUBLE: float, INT: int}.get(field.dataType, default_parser)
        try:
            return name, parser(text) if text else None
        except ValueError:
            return name, None

    lines = [row["line_text"] for row in run_sql(data_dir, "FROM training_lines")]
    expected = [
        dict(map(parse_field, TRAINING_RECORD, values + [""] * 18))
        for values in csv.reader(lines)
        if values and values != TRAINING_RECORD.names
    ]
    assert_same_rows(
        collect_rows(messages.read_training_csv(spark, data_dir)), expected
    )


def test_csv_round_trip_tolerates_malformed_lines_and_unsafe_file_names(
    spark, tmp_path
):
    lines = [
        ("a.csv", ",".join(TRAINING_RECORD.names)),
        ("a.csv", '1," say ""hi"", \\ ",2.5'),
        ("a.csv", ""),
        ("a.csv", '2,"never closed'),
        ("", '3,"",NaN'),
        ("../up/ü" * 99, "#4,x,ten" + ",extra" * 30),
        ("_hidden.csv", "5,y,1" + "," * 1_100_000),
    ]
    lines_df = create_local_dataframe(
        spark, lines, build_schema(file_name=TEXT, line_text=TEXT)
    )
    write_training_files(lines_df, str(tmp_path / "files"))
    records_df = read_training_csv(spark, str(tmp_path / "files"))
    assert collect_sorted_tuples(
        records_df, "transaction_id", "user_id", "transaction_amount"
    ) == [
        ("#4", "x", None),
        ("1", ' say "hi", \\ ', 2.5),
        ("2", "never closed", None),
        ("3", None, None),
        ("5", "y", 1.0),
    ]
