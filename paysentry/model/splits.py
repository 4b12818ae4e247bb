"""Filter labelled data to usable rows and split it into training and test sets."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.functions.fields import all_not_null
from paysentry.functions.times import as_utc
from paysentry.schemas import LABEL, NUMERIC_FEATURES

TRAIN_SHARE = 0.8
SEED = 42

_COPIES_PER_STEP = 100_000


def is_usable(required_cols: Sequence[str] = NUMERIC_FEATURES) -> Column:
    """Check that the label is 0 or 1 and all `required_cols` are non-null. Never returns null."""
    return all_not_null([LABEL, *required_cols]) & F.col(LABEL).isin(0, 1)


def split_by_key(
    df: DataFrame,
    *keys: Column | str,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add `split` based on a hash of the keys, so it is stable across reruns and file layouts."""
    hash_fraction = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(
        2**53
    )
    return _with_split(df, hash_fraction < train_share)


def split_by_transaction(df: DataFrame, row_id: str, seed: int = SEED) -> DataFrame:
    """Add `split` by transaction id, so duplicates can't leak between training and test sets."""
    fallback_key = F.when(F.col("transaction_id").isNull(), F.col(row_id))
    return split_by_key(df, "transaction_id", fallback_key, seed=seed)


def split_at_random(
    df: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Add `split` to rows without an id by hashing each row's values and duplicate index.

    Duplicates are assigned independently, and the result is stable across reruns and file layouts.
    Duplicates are counted before the shuffle, and heavily duplicated rows are expanded again
    across multiple tasks to avoid skew.
    """
    chunk_start = F.col("_first")
    duplicate_count = F.col("_copies")
    chunk_end = F.least(chunk_start + _COPIES_PER_STEP - 1, duplicate_count)
    numbered_df = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(1), duplicate_count, F.lit(_COPIES_PER_STEP))),
        )
        .repartition(*df.columns, chunk_start)
        .withColumn("_copy", F.explode(F.sequence(chunk_start, chunk_end)))
    )
    split_df = split_by_key(
        numbered_df, *df.columns, "_copy", train_share=train_share, seed=seed
    )
    return split_df.select(*df.columns, "split")


def split_by_time(df: DataFrame, test_start: datetime) -> DataFrame:
    """Add `split`, holding out rows at or after `test_start`. Drops rows with no `event_time`."""
    event_time = F.col("event_time")
    return _with_split(
        df.filter(event_time.isNotNull()), event_time < as_utc(test_start)
    )


def side(df: DataFrame, name: str) -> DataFrame:
    """Return the rows in the named split, either `train` or `test`."""
    return df.filter(F.col("split") == name)


def _with_split(df: DataFrame, is_train: Column) -> DataFrame:
    return df.withColumn("split", F.when(is_train, "train").otherwise("test"))
