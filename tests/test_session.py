"""Test that jobs apply performance settings and restore the session config afterwards."""

from threading import Event

import pytest

from tripclock.operators.tasks import run_concurrently
from tripclock.session import (
    HUGE_METHOD_LIMIT_KEY,
    temporary_options,
    with_short_methods,
)

SPARK_DEFAULT = "65535"


def test_session_config_is_restored_after_last_concurrent_job(spark):
    first_started = Event()
    second_started = Event()
    first_finished = Event()

    @with_short_methods
    def job(spark, started, can_finish):
        started.set()
        assert can_finish.wait(60)
        return spark.conf.get(HUGE_METHOD_LIMIT_KEY)

    tasks = {
        "first": lambda: (
            job(spark, first_started, second_started),
            first_finished.set(),
        )[0],
        "second": lambda: first_started.wait(60)
        and job(spark, second_started, first_finished),
    }
    with temporary_options(spark, {HUGE_METHOD_LIMIT_KEY: SPARK_DEFAULT}):
        assert run_concurrently(spark, tasks) == {"first": "8000", "second": "8000"}
        assert spark.conf.get(HUGE_METHOD_LIMIT_KEY) == SPARK_DEFAULT
