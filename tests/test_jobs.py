from threading import Barrier
from time import sleep

import pytest

from hirelake.jobs import run_concurrently
from hirelake.sources.files import Location
from hirelake.sources.scratch import freeing_intermediates, materialize


def test_jobs_run_concurrently_and_return_results_in_order(spark):
    both_started = Barrier(2, timeout=60)

    def count_rows(num_rows: int) -> int:
        both_started.wait()
        return spark.range(num_rows).count()

    assert run_concurrently(spark, lambda: count_rows(5), lambda: count_rows(2)) == [
        5,
        2,
    ]
    assert run_concurrently(spark) == []


def test_exception_is_raised_only_after_other_jobs_finish(spark):
    completed = []

    def run_slow_job() -> None:
        sleep(0.3)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_job)
    assert completed == ["slow"]


def test_each_job_inherits_isolated_copy_of_local_properties(spark):
    sc = spark.sparkContext
    both_changed = Barrier(2, timeout=60)

    def append_to_owner(suffix: str) -> str:
        sc.setLocalProperty("owner", sc.getLocalProperty("owner") + suffix)
        both_changed.wait()
        return sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    try:
        assert run_concurrently(
            spark, lambda: append_to_owner("/a"), lambda: append_to_owner("/b")
        ) == ["caller/a", "caller/b"]
    finally:
        sc.setLocalProperty("owner", None)


def test_job_intermediates_are_deleted_when_caller_scope_exits(spark):
    with freeing_intermediates(spark):
        [files] = run_concurrently(
            spark, lambda: materialize(spark.range(3)).inputFiles()
        )
        assert Location(spark, files[0]).exists()
    assert not Location(spark, files[0]).exists()
