"""Check that every job with a SQL equivalent returns the same rows on sample, edge-case and empty tables."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from foldline import plans
from tests.odd_tables import make_edge_case_tables
from tests.support import LARGE_TABLE_CONF, assert_matches_sql, write_tables


def _find_job_sql_pairs() -> dict[str, tuple]:
    pairs = {}
    for module in pkgutil.iter_modules(plans.__path__, "foldline.plans."):
        if module.name.endswith("_sql"):
            job_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, sql in vars(importlib.import_module(module.name)).items():
                if name.isupper() and callable(
                    job := getattr(job_module, name.lower(), None)
                ):
                    pairs[name.lower()] = job, sql
    return pairs


JOB_SQL_PAIRS = _find_job_sql_pairs()


@pytest.fixture(scope="module")
def comparisons(request, spark, small_data, tmp_path_factory):
    """Run the selected comparisons concurrently, since each is too small to use all cores, and yield their futures."""
    large_table_session = spark.newSession()
    for key, value in LARGE_TABLE_CONF.items():
        large_table_session.conf.set(key, value)
    inputs = {
        "sample": (spark, small_data),
        "odd": (
            large_table_session,
            write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables()),
        ),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }

    def compare(name: str, tables: str) -> None:
        (job, sql), (session, data_dir) = JOB_SQL_PAIRS[name], inputs[tables]
        assert_matches_sql(job(session, data_dir), data_dir, sql)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", JOB_SQL_PAIRS)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
