"""Literal columns built from Python collections."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def typed_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a typed literal from a list or dict, avoiding the per-element JVM calls of `lit`."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
