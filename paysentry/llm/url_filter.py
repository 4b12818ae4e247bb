"""Allow or block URLs using host and path rules, without joining against the pages.

Each URL is expanded into a few candidate rule keys. A Bloom filter cascade over all candidate keys
in the corpus identifies exactly which of them are rules. Only DataFrame functions are used.
"""

from collections.abc import Iterable
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.literals import typed_literal
from paysentry.llm.bloom_cascade import BloomCascade
from paysentry.llm.relations import hash_bucket, temp_column_name
from paysentry.session import truncate_lineage

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# The length limits bound the number of distinct rule shapes, regardless of the rule count.
_RULE = rf"(?s)\A(?:{ALLOW}|{BLOCK}) [^/]{{1,253}}(?:/.{{0,2047}})?\z"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a rules DataFrame for `apply_url_rules` from a short list of (verdict, host, path)."""
    records = [
        {"verdict": verdict, "host": host, "path": path}
        for verdict, host, path in rules
    ]
    rules_literal = typed_literal(
        records, "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rules_literal))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_cascade: int = 5_000_000,
) -> DataFrame:
    """Add the `host` and `path` of each `url`, its best-matching `rule`, and its `verdict`.

    `rules` has columns `verdict`, `host` and `path` (null, empty or starting with a slash). A rule
    matches URLs on its host or any subdomain whose path starts with the rule's path. The longest
    match takes precedence; ties go to block rules, then to the rule that sorts last. Unmatched
    URLs get the `default` verdict.

    Each cascade is embedded in the query plan, so it is limited to about `rules_per_cascade` rules.
    Larger rule sets are applied in multiple passes, with the same result.

    A URL that is null or has no `://` gets an empty host and path. URLs are never truncated, and
    duplicate rows get identical verdicts. The four output columns are overwritten if present; all
    other columns are preserved. Empty input produces an empty result.
    """
    rule_keys_df = truncate_lineage(_rule_keys(rules))
    is_malformed = ~F.coalesce(F.col("key").rlike(_RULE), F.lit(False))
    rule_count, malformed_count, shapes = rule_keys_df.agg(
        F.count("*"),
        F.count_if(is_malformed),
        F.collect_set(F.when(~is_malformed, F.col("shape"))),
    ).first()
    if malformed_count or default not in (ALLOW, BLOCK):
        raise ValueError(
            "a rule needs a verdict of allow or block, a host and a path from a slash"
        )

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed_df = pages.withColumns(
        {"host": F.translate(host, _UPPER, _LOWER), "path": path}
    )
    candidate_keys = _candidate_keys(sorted(shapes))
    candidates_df = parsed_df.select(F.explode(candidate_keys).alias("key"))

    best_match_col = temp_column_name()
    num_passes = max(1, ceil(rule_count / rules_per_cascade))
    result_df = parsed_df.withColumn(best_match_col, F.lit(None))
    for pass_index in range(num_passes):
        cascade = BloomCascade.of(
            rule_keys_df.filter(hash_bucket("key", num_passes) == pass_index),
            candidates_df,
        )
        matches = F.transform(F.filter(candidate_keys, cascade.contains), _precedence)
        result_df = truncate_lineage(result_df) if pass_index else result_df
        result_df = result_df.withColumn(
            best_match_col, F.greatest(best_match_col, F.array_max(matches))
        )
    verdict, rule = (
        F.get(F.split(F.col(best_match_col)["key"], " ", 2), part) for part in (0, 1)
    )
    output_columns = {"rule": rule, "verdict": F.coalesce(verdict, F.lit(default))}
    return result_df.withColumns(output_columns).drop(best_match_col)


def _rule_keys(rules: DataFrame) -> DataFrame:
    """Return each rule's `key` and `shape` (verdict, host label count and path length)."""
    host = F.translate(F.col("host").cast("string"), _UPPER, _LOWER)
    path = F.coalesce(F.col("path").cast("string"), F.lit(""))
    shape = F.struct(
        "verdict",
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("length"),
    )
    is_unambiguous = ~host.contains("/") & ((path == "") | path.startswith("/"))
    key = F.when(is_unambiguous, _key(F.col("verdict"), host, path))
    return rules.select(key.alias("key"), shape.alias("shape"))


def _candidate_keys(shapes: list) -> Column:
    """Truncate the URL to one key per shape. A rule matches iff its key is among these."""
    shapes_type = "array<struct<verdict: string, labels: int, length: int>>"

    def build_key(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["labels"]
        )
        return _key(shape["verdict"], domain, F.substring("path", 1, shape["length"]))

    return F.transform(
        typed_literal([shape.asDict() for shape in shapes], shapes_type), build_key
    )


def _key(verdict: Column, host: Column, path: Column) -> Column:
    return F.concat(verdict, F.lit(" "), host, path)


def _precedence(key: Column) -> Column:
    """Build a sort key that ranks rules by length, then lexicographically.

    Both verdicts have five letters and `block` sorts after `allow`, so ties go to `block`.
    """
    return F.struct(F.length(key).alias("length"), key.alias("key"))
