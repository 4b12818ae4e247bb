"""Test helpers for comparing results and querying the exported tables with DuckDB."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb

from paysentry.sources.tables import create_local_dataframe


def collect_rows(df):
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return _arrow_to_dicts(df.toArrow())


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def collect_sorted_values(df, column):
    """Collect one column's values as a sorted list."""
    return [value for (value,) in collect_sorted_tuples(df, column)]


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return the rows as dicts."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{table_path}')"
            )
        return _arrow_to_dicts(conn.sql(sql).to_arrow_table())


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing doubles to nine significant digits."""
    assert len(actual) == len(expected)
    sorted_lists = (
        sorted(rows, key=lambda r: _sort_key_doubles_last(r.values()))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_lists, strict=True):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def at(seconds):
    """Return the timestamp `seconds` after 2024-01-30 UTC, a day before the export's as-of time."""
    return datetime(2024, 1, 30, tzinfo=UTC) + timedelta(seconds=seconds)


def table(spark, schema, rows):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return create_local_dataframe(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


@contextmanager
def running_ahead(spark, folders, **settings):
    """Submit each job with its data directory and yield a dict mapping jobs to futures of rows.

    Small jobs spend most of their time waiting, so several run concurrently.
    """

    def run_job(job, data_dir):
        return collect_rows(job(spark, data_dir, **settings))

    with ThreadPoolExecutor(5) as pool:
        yield {
            job: pool.submit(run_job, job, data_dir)
            for job, data_dir in folders.items()
        }
        pool.shutdown(cancel_futures=True)


@contextmanager
def spreading_out(spark):
    """Disable partition coalescing and auto-broadcast joins so small inputs run like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def is_fully_cached(df):
    """Return whether every partition of a persisted DataFrame has been materialized."""
    cache_manager = df.sparkSession._jsparkSession.sharedState().cacheManager()
    cache_builder = (
        cache_manager.lookupCachedData(df._jdf)
        .get()
        .cachedRepresentation()
        .cacheBuilder()
    )
    return cache_builder.isCachedColumnBuffersLoaded()


def _arrow_to_dicts(arrow_table):
    def normalize_timezone(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    return [
        {name: normalize_timezone(value) for name, value in row.items()}
        for row in arrow_table.to_pylist()
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected and type(actual) is type(expected)


def _sort_key(values):
    return [(value is not None, value) for value in values]


def _sort_key_doubles_last(values):
    non_doubles = [None if isinstance(value, float) else value for value in values]
    doubles = [value if isinstance(value, float) else None for value in values]
    return _sort_key(non_doubles + doubles)
