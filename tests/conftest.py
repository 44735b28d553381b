"""Shared pytest fixtures."""

import itertools
from contextlib import contextmanager

import pytest

from epimart.session import build_session
from epimart.storage.table import Table
from epimart.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def data_dir(tmp_path):
    """Return a fresh input path to populate with ``add_rows``."""
    return tmp_path / "inputs"


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "mart")


@pytest.fixture
def warehouse(spark, output_dir):
    return Warehouse(spark, output_dir)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stopped_at_commit(monkeypatch):
    """Return a context manager that injects a failure just before or after the nth table commit."""
    original_commit = Table.commit

    @contextmanager
    def fail_at_commit(commit_number, after=False):
        call_counter = itertools.count(1)

        def failing_commit(*args):
            should_fail = next(call_counter) == commit_number
            if after or not should_fail:
                original_commit(*args)
            if should_fail:
                raise OSError("simulated stop")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated stop"
        ):
            patch.setattr(Table, "commit", failing_commit)
            yield

    return fail_at_commit
