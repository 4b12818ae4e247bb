"""Test that each stage's output propagates to the end of the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from paysentry.llm.relations import stored
from tests.llm.support import documents, edge_case_rows, prose, with_clashing_columns
from tests.support import collect_rows, collect_sorted_tuples


def test_each_stage_drops_expected_documents(spark, tmp_path, monkeypatch):
    langs = ["aa"] * 50 + ["bb"] * 40
    clean = [(n, prose(n, lang=lang), lang, "web") for n, lang in enumerate(langs)]
    low_quality = (100, prose(100).replace(" ", "### "), "aa", "web")
    unknown_script = (
        101,
        prose(101).translate(str.maketrans("aiuktns", "αιυκτνσ")),
        None,
        "web",
    )
    duplicates = [(102, prose(3), "aa", "web"), (103, prose(4) + " more", "aa", "web")]
    docs = with_clashing_columns(
        documents(spark, [*clean, low_quality, unknown_script, *duplicates])
    )
    docs = docs.union(with_clashing_columns(documents(spark, edge_case_rows())))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    stage_outputs = {}

    def store_and_capture(df, name):
        return stage_outputs.setdefault(name, stored(df, name))

    monkeypatch.setattr(corpus_pipeline, "stored", store_and_capture)
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))

    *filtered_dfs, mixed_df, _ = stage_outputs.values()
    assert all(df.columns == docs.columns for df in [*filtered_dfs, mixed_df])
    id_counts = [
        Counter(row["doc_id"] for row in collect_rows(df))
        for df in [docs, *filtered_dfs]
    ]
    assert id_counts[0] - id_counts[1] == Counter([100, 900, 901, 902, -908, None])
    assert id_counts[1] - id_counts[2] == Counter([101])
    assert id_counts[2] - id_counts[3] == Counter([102, 103, 907])
    mixed_ids = [row["doc_id"] for row in collect_rows(mixed_df)]
    assert set(mixed_ids) <= set(id_counts[3]) and set(Counter(mixed_ids).values()) == {
        1,
        2,
    }
    encoded_rows = collect_sorted_tuples(
        encoded_df, "shard", "split", "row", "doc_id", "decodes_back"
    )
    assert [row[3:] for row in encoded_rows] == [(doc_id, True) for doc_id in mixed_ids]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, name, stage):
    assert stored(stage(spark, documents(spark, []), ""), name).isEmpty()
