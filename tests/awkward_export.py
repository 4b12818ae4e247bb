"""Generate a small synthetic export that covers the edge cases the tables allow.

A third of the rows belong to one user, and a third are duplicates of one row. Timestamps cluster
on the jobs' time boundaries, to the microsecond, and arrival order differs from `received_at` order.
"""

import json
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from paysentry.plans.export import TABLES
from paysentry.schemas import (
    CATEGORICAL_FEATURES,
    FEATURE_SETS,
    RAW_PAYMENT,
    SCORED_PAYMENT,
)
from tests.support import at

ROWS = 360

_TEXTS = [
    None,
    "",
    "Quay",
    "quay",
    "Quay ",
    "UNKNOWN",
    "Unknown",
    "\uffee",
    "\U0001f3e6",
    'a,"b"',
]
_MODEL_TEXTS = [None, "", "Quay", "Quay", "quay", "Quay ", "UNKNOWN"]
_USERS = ["", "USER_1", "user_1", " USER_1", "USER_2", "\uffee", "\U0001f3e6"]
_AMOUNTS = [0.0, -20.25, 0.01, 19.99, 250.5, 7000.0]
_SCORES = [0.0, 0.3, 0.6, 0.8, 0.9, 0.90001, 1.0]
_HOURS = [-170, -144, -25, -24, -1, 0, 2, 12, 23, 24, 30]
_SECONDS = [-600, -1, 0, 0, 1, 599, 600, 601, 1200, 1201]
_MICROS = [0, 0, 0, 1, -1, 500_000]


def write_edge_case_export(folder, seed=7):
    """Write every table except `training_lines` to `folder` as Parquet."""
    generator = _ExportGenerator(seed)
    for name, schema in TABLES.items():
        if name != "training_lines":
            table = pa.Table.from_pylist(
                getattr(generator, name)(), to_arrow_schema(schema)
            )
            pq.write_table(table, folder / f"{name}.parquet")


class _ExportGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def sometimes_null(self, value):
        return None if self.random.random() < 0.04 else value

    def moment(self):
        base_time = at(self.pick(_HOURS) * 3600 + self.pick(_SECONDS))
        return base_time + timedelta(microseconds=self.pick(_MICROS))

    def delayed(self, timestamp):
        return timestamp + timedelta(
            seconds=self.pick([-700, 0, 0, 2, 2, 599, 600, 601, 86_400])
        )

    def with_copies(self, make_row):
        """Generate rows, a third of which are duplicates of a single row with no nulls."""
        original = next(row for row in iter(make_row, None) if None not in row.values())
        return [dict(original) if i % 3 == 1 else make_row() for i in range(ROWS)]

    def payment(self):
        fields = {
            "transaction_id": f"TXN_{self.random.randrange(ROWS)}{self.pick(['', '', ' '])}",
            "user_id": self.pick(["BUSY"] * 4 + _USERS),
            "transaction_amount": self.pick(_AMOUNTS),
            "event_time": self.moment(),
            "account_balance": self.pick(_AMOUNTS),
            "card_age": self.pick([0, 3, 40]),
            "transaction_distance": self.pick([0.0, 12.5]),
            "risk_score": self.pick([0.1, 0.7, 0.74, 0.75, 0.99]),
            "is_weekend": self.pick([0, 1, 2]),
        }
        categories = {name: self.pick(_TEXTS) for name in CATEGORICAL_FEATURES}
        return {
            name: self.sometimes_null(value) for name, value in fields.items()
        } | categories

    def scored(self):
        prediction = {
            "fraud_flag": self.pick([0, 1, 1, 2]),
            "fraud_score": self.pick(_SCORES),
        }
        return (
            self.payment()
            | prediction
            | {"failed_transaction_count_10m": self.pick([0, 2])}
        )

    def payload(self, row, schema, time_field):
        if self.random.random() < 0.05:
            return self.pick(
                [None, "", "{}", "[{}]", "ping", '{"User_ID": "USER_1", "Card']
            )
        fields = {name: row.get(name.lower()) for name in schema.names}
        time_formats = ["%F %T"] * 4 + [
            "%FT%T.%f",
            "%FT%H:%M",
            "%FT%T.250+05:30",
            " %F %T\t",
            "%F",
            "?",
        ]
        fields[time_field] = row["event_time"] and row["event_time"].strftime(
            self.pick(time_formats)
        )
        if self.random.random() < 0.05:
            fields["Transaction_Amount"] = self.pick(["12.5", "n/a", True, 7])
        return json.dumps(fields)

    def payments(self):
        return [
            dict(
                row,
                arrival_seq=2**60 + n,
                received_at=self.delayed(row["event_time"] or at(0)),
            )
            for n, row in enumerate(self.with_copies(self.payment))
        ]

    def labeled_payments(self):
        return [
            row | {"row_id": n, "fraud_label": self.pick([0, 0, 0, 1, 1, 2, None])}
            for n, row in enumerate(self.with_copies(self.payment))
        ]

    def raw_messages(self):
        return [
            {
                "message_id": 5 * n,
                "received_at": self.moment(),
                "payload": self.payload(row, RAW_PAYMENT, "Timestamp"),
            }
            for n, row in enumerate(self.with_copies(self.payment))
        ]

    def scored_messages(self):
        return [
            {
                "message_id": (n - 100) * 2**50,
                "topic": self.pick(
                    ["all_transactions", "fraud_alerts"] * 8 + ["other"]
                ),
                "received_at": self.moment(),
                "payload": self.payload(row, SCORED_PAYMENT, "event_time"),
            }
            for n, row in enumerate(self.with_copies(self.scored))
        ]

    def stored_transactions(self):
        rows = []
        for n, transaction_number in enumerate(
            self.random.sample(range(3 * ROWS), ROWS)
        ):
            event_time = self.moment()
            required_fields = {
                "transaction_id": f"TXN_{transaction_number}",
                "id": 7 * n,
                "user_id": self.pick(["BUSY"] * 4 + _USERS),
                "transaction_amount": self.pick(_AMOUNTS),
                "event_time": event_time,
                "created_at": at(0) if n % 3 == 1 else self.delayed(event_time),
            }
            rows.append(self.scored() | required_fields)
        return rows

    stored_alerts = stored_transactions

    def ingest_log(self):
        def make_entry():
            return {
                "entry_id": self.random.randrange(2**62),
                "topic": "fraud_alerts",
                "outcome": self.pick(["stored", "stored", "Stored", "rejected", None]),
                "elapsed_ms": self.pick([None, 0, 100, 101, 300]),
                "logged_at": self.moment(),
            }

        return self.with_copies(make_entry)

    def model_terms(self):
        scales = {
            "risk_score": 2.0,
            "is_weekend": 0.3,
            "failed_transaction_count_10m": 0.1,
        }
        terms = []
        for model, feature_set in (
            ("deployed", "six"),
            ("lean", "five"),
            ("rolling", "eight"),
        ):
            inputs = [("intercept", None, 1.0)]
            inputs += [
                (name, None, scales.get(name, 0.001))
                for name in FEATURE_SETS[feature_set]
            ]
            inputs += [
                (name, value, 1.0)
                for name in CATEGORICAL_FEATURES
                for value in _MODEL_TEXTS
            ]
            terms += [
                {
                    "model_name": model,
                    "feature": feature,
                    "category": category,
                    "weight": self.random.uniform(-scale, scale),
                }
                for feature, category, scale in inputs
            ]
        return terms
