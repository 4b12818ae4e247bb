"""Join, materialisation and column helpers that use only the DataFrame API."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.session import new_workspace_path, get_shuffle_partitions

BROADCAST_ROWS_SETTING = "spark.paysentry.llm.broadcastRows"
_BROADCAST_ROWS = 20_000


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left-join a possibly skewed `df` to a narrow lookup table with one row per `join_key`.

    The lookup table is counted, and broadcast if it is within `BROADCAST_ROWS_SETTING`. Otherwise
    `df` is salted by hashing `salt_by`, and each lookup row is replicated only for the salts that
    occur with its key. Both inputs are read twice, so they should be materialised.
    """
    spark = df.sparkSession
    if lookup_df.count() <= int(
        spark.conf.get(BROADCAST_ROWS_SETTING, str(_BROADCAST_ROWS))
    ):
        return df.join(F.broadcast(lookup_df), join_key, "left")
    salt_col = temp_column_name()
    salted_df = df.withColumn(
        salt_col, hash_bucket(salt_by, 4 * get_shuffle_partitions(spark))
    )
    salted_lookup_df = (
        salted_df.select(join_key, salt_col).distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, salt_col], "left").drop(salt_col)


def hash_bucket(value: Column | str, n_buckets: Column | int) -> Column:
    """Hash a value into `[0, n_buckets)`. The result is deterministic across task retries."""
    return F.pmod(F.xxhash64(value), F.lit(n_buckets))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise `df` as Parquet in the shared workspace so that later reads can prune columns."""
    path = new_workspace_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    fields = {
        name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names
    }
    return df.withColumns(fields).drop(temp_col)


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{uuid4().hex}"
