"""Tests that Bloom cascade verdicts exactly match a brute-force rule scan. URLs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from paysentry.llm import queries, queries_sql
from paysentry.llm.bloom_cascade import BloomCascade
from paysentry.llm.url_filter import apply_url_rules, build_rule_table
from paysentry.schemas import LONG, TEXT, build_schema
from paysentry.sources.tables import create_local_dataframe
from tests.llm.support import with_clashing_columns
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
    collect_sorted_values,
)


def pages(spark, urls):
    return create_local_dataframe(
        spark, enumerate(urls), build_schema(page_id=LONG, url=TEXT)
    ).repartition(2)


def test_cascade_eliminates_false_positives_from_each_level(spark):
    universe_df = spark.range(60_000).withColumn("key", F.col("id").cast("string"))
    cascade = BloomCascade.of(universe_df.filter("id % 9 = 0"), universe_df)
    assert (
        len(cascade.levels) > 3
        and sum(len(level.bits) for level in cascade.levels) < 12_000
    )
    assert universe_df.filter(cascade.levels[0].admits(F.col("key"))).count() > 8_000
    assert collect_sorted_values(
        universe_df.filter(cascade.contains(F.col("key"))), "id"
    ) == [*range(0, 60_000, 9)]


@pytest.mark.parametrize("rules_per_cascade", [1_000, 20])
def test_longest_matching_rule_takes_precedence(spark, rules_per_cascade):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 3)))
        return host, "".join(rng.choices(["/x", "/y", "/"], k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(40)
    ]
    url_parts = [generate_host_and_path() for _ in range(500)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(domain + prefix), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected.append((page_id, *max(matching_rules, default=(0, "block", None))[1:]))
    pages_df = pages(spark, [f"https://{host}{path}" for host, path in url_parts])
    verdicts_df = apply_url_rules(
        pages_df, build_rule_table(spark, rules), "block", rules_per_cascade
    )
    assert collect_sorted_tuples(verdicts_df, "page_id", "verdict", "rule") == expected


def test_handles_edge_case_urls(spark):
    long_path = "/en/" + "x" * 100_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("a.net/x", "", "", None, "allow"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net?to=/", "a.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("HTTP://É.Example.NET/EN/#a", "É.example.net", "/EN/", "net/", "block"),
        ("://net/\n?u=http://org/fr/", "net", "/\n", "net/", "block"),
        (
            f"x://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
    ] * 2
    pages_df = with_clashing_columns(pages(spark, [case[0] for case in cases]))
    verdicts_df = apply_url_rules(pages_df, build_rule_table(spark, queries.URL_RULES))
    assert verdicts_df.columns == pages_df.columns
    actual = collect_sorted_tuples(
        verdicts_df, "page_id", "url", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == cases


def test_empty_inputs_and_malformed_rules(spark):
    single_page_df = pages(spark, ["http://net/"])
    assert apply_url_rules(
        single_page_df.limit(0), build_rule_table(spark, queries.URL_RULES)
    ).isEmpty()
    unmatched_df = apply_url_rules(single_page_df, build_rule_table(spark, []))
    assert collect_sorted_tuples(unmatched_df, "rule", "verdict") == [(None, "allow")]
    for rule in [("deny", "net", "/"), ("block", None, "/"), ("block", "net", "en")]:
        with pytest.raises(ValueError, match="a rule needs"):
            apply_url_rules(single_page_df, build_rule_table(spark, [rule]))


@pytest.mark.usefixtures("without_python")
def test_query_matches_reference_sql_without_join_or_shuffle(spark, data_dir):
    verdicts_df = queries.url_verdicts(spark, data_dir)
    assert "Join" not in get_physical_plan(
        verdicts_df
    ) and "Exchange" not in get_physical_plan(verdicts_df)
    assert_same_rows(
        collect_rows(verdicts_df), run_sql(data_dir, queries_sql.URL_VERDICTS)
    )
