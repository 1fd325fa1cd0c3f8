import os
from contextlib import contextmanager
from itertools import count

import pytest

from foldline.session import build_session
from foldline.sources.folders import Folder
from tests.support import LARGE_TABLE_CONF


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_data_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture
def like_a_large_table(spark):
    for name, value in LARGE_TABLE_CONF.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_TABLE_CONF:
        spark.conf.unset(name)


@pytest.fixture
def stopped_at(monkeypatch):
    """Fail the wrapped job on its ``nth`` write to a table: just before the commit, or just after if ``committed``."""

    @contextmanager
    def inject_failure(table: str, nth: int = 1, committed: bool = False):
        original_mark = Folder.mark
        write_counter = count(1)

        def mark_or_fail(folder: Folder, name: str) -> None:
            should_fail = (
                f"/{table}/commit=" in folder.uri() and next(write_counter) == nth
            )
            if committed or not should_fail:
                original_mark(folder, name)
            if should_fail:
                raise RuntimeError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(Folder, "mark", mark_or_fail)
            yield

    return inject_failure
