"""Synthetic documents and brute-force reference implementations for the operator tests."""

import random
import re

from pyspark.sql import functions as F

from paysentry.schemas import LONG, TEXT, build_schema
from paysentry.sources.tables import create_local_dataframe

DOCUMENT = build_schema(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT)

SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu sa si su".split(),
    "bb": "bro ble dro dle gro gle oom eem orv elv".split(),
}

# Names that the operators use for their output and temporary columns.
CLASHING_COLUMNS = (
    "row size score place position positions target taken host path rule verdict key profile runs"
    " node links words lines windows point cohort estimate distance kept fingerprint lot turn"
    " lang_pred component_id n_links token_ids decoded predicted toxic sentence passage start"
    " n_tokens content digest vector document shard"
).split()


def prose(seed, words=120, lang="aa"):
    """Generate synthetic sentences deterministically from `seed`."""
    rng = random.Random(seed)
    separators = [" "] * 10 + [". ", ".\n"]
    return "".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        + rng.choice(separators)
        for _ in range(words)
    )


def documents(spark, rows):
    """Create a DataFrame from texts (assigned IDs from 0) or tuples in `DOCUMENT` column order."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    return create_local_dataframe(
        spark, [(*row, "aa", "web")[:4] for row in rows], DOCUMENT
    ).repartition(3)


def edge_case_rows():
    """Return rows covering nulls in each column, empty and long texts, and duplicate rows and IDs."""
    return [
        (900, None, "aa", "web"),
        (901, "", "aa", "web"),
        (902, " \t\n\x0b\x0c\r", "aa", "web"),
        (903, prose(903), None, "web"),
        (904, prose(904), "aa", None),
        (None, prose(905), "aa", "web"),
        (None, None, None, None),
        (906, prose(906, words=60_000), "aa", "web"),
        (907, prose(907), "aa", "web"),
        (907, prose(907), "aa", "web"),
        (-908, prose(908), "aa", "web"),
        (-908, "12 34", "aa", "web"),
    ]


def with_clashing_columns(df):
    """Add a literal column for each missing name in `CLASHING_COLUMNS`, plus a dotted name."""
    missing_columns = [
        name for name in [*CLASHING_COLUMNS, "a.b"] if name not in df.columns
    ]
    return df.select("*", *(F.lit("extra").alias(name) for name in missing_columns))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_components(items, is_linked):
    """Map each ID in `items` to its component's smallest ID and its degree, comparing all pairs."""
    adjacency = {
        a: [b for b in items if a != b and is_linked(items[a], items[b])] for a in items
    }
    component_ids = {}
    for root in sorted(items):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return {node: (component_ids[node], len(adjacency[node])) for node in items}
