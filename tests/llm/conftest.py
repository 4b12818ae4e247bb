"""Fixtures for the corpus tests."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from paysentry.llm.relations import BROADCAST_ROWS_SETTING
from tests.support import get_physical_plan, spreading_out


@pytest.fixture
def as_at_scale(spark):
    """Disable broadcasts and partition coalescing so small inputs use large-scale code paths."""
    spark.conf.set(BROADCAST_ROWS_SETTING, "0")
    with spreading_out(spark):
        yield
    spark.conf.unset(BROADCAST_ROWS_SETTING)


@pytest.fixture
def without_python(spark, monkeypatch):
    """Fail if any plan the test executes, including intermediate plans, contains a Python UDF."""
    plans = []

    def patch_action(cls, name, get_df):
        action = getattr(cls, name)

        def record_plan(self, *args, **kwargs):
            plans.append(get_physical_plan(get_df(self)))
            return action(self, *args, **kwargs)

        monkeypatch.setattr(cls, name, record_plan)

    for name in ("checkpoint", "collect", "count", "toArrow"):
        patch_action(type(spark.range(0)), name, lambda df: df)
    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    yield
    assert plans and not any(
        re.search("EvalPython|InPandas|InArrow", plan) for plan in plans
    )
