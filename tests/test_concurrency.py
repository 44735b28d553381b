"""Tests for running Spark actions concurrently."""

import threading
import time

import pytest

from epimart.concurrency import run_concurrently


def test_calls_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def get_team_property():
        barrier.wait()
        return sc.getLocalProperty("team")

    sc.setLocalProperty("team", "health")
    try:
        assert run_concurrently(
            spark, [get_team_property, lambda: get_team_property().upper()]
        ) == ["health", "HEALTH"]
    finally:
        sc.setLocalProperty("team", None)


def test_error_propagates_after_running_calls_finish(spark):
    started = threading.Event()
    finished = threading.Event()

    def slow_call():
        started.set()
        time.sleep(0.2)
        finished.set()

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: started.wait() / 0, slow_call])
    assert finished.is_set()
