"""Every job with a reference SQL query matches that query's result on the exported tables."""

import importlib
import inspect
import pkgutil

import pytest

from paysentry import plans
from tests.support import assert_same_rows, run_sql, running_ahead, spreading_out


def get_job_sql_pairs():
    """Yield each job with its query, looked up by uppercase name in the sibling `_sql` module."""
    module_names = {module.name for module in pkgutil.iter_modules(plans.__path__)}
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        job_module = importlib.import_module(f"{plans.__name__}.{name}")
        sql_module = importlib.import_module(f"{job_module.__name__}_sql")
        for job_name, job in inspect.getmembers(job_module, inspect.isfunction):
            if hasattr(sql_module, job_name.upper()):
                yield pytest.param(
                    job, getattr(sql_module, job_name.upper()), id=job_name
                )


@pytest.fixture(scope="module", params=["export", "hot keys and boundaries"])
def folder(request, spark, data_dir, awkward_dir):
    if request.param == "export":
        yield data_dir
    else:
        with spreading_out(spark):
            yield awkward_dir


@pytest.fixture(scope="module")
def results(request, spark, folder):
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with running_ahead(
        spark, {item.callspec.params["job"]: folder for item in selected_tests}
    ) as futures:
        yield futures


@pytest.mark.parametrize(("job", "sql"), list(get_job_sql_pairs()))
def test_job_matches_reference_sql(folder, results, job, sql):
    expected = run_sql(folder, sql)
    assert expected
    assert_same_rows(results[job].result(), expected)
