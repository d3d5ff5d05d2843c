"""Check that jobs return the same rows after repeated shuffle output loss, simulating executor failures."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from tallyweek.llm import jobs
from tests.support import collect_sorted_tuples

SHUFFLING_JOBS = [
    jobs.nearest_vectors,
    jobs.repeated_passages,
    jobs.document_shards,
    jobs.near_duplicate_groups,
    jobs.token_file_contents,
    jobs.exact_duplicate_groups,
]


@contextmanager
def losing_shuffle_output(spark) -> Iterator[set[int]]:
    """Unregister all existing shuffle output once during each Spark job. Yields the affected job ids."""
    sc = spark.sparkContext
    affected_job_ids = set()
    stop_event = Event()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()

    def inject_failures() -> None:
        while not stop_event.wait(0.01):
            if (
                new_job_ids := set(sc.statusTracker().getActiveJobsIds())
                - affected_job_ids
            ):
                affected_job_ids.update(new_job_ids)
                map_output_tracker.removeOutputsOnExecutor("driver")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize("job", SHUFFLING_JOBS, ids=lambda job: job.__name__)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_root, job):
    data_dir = str(data_root / "sf0.001")
    expected = collect_sorted_tuples(job(spark, data_dir))
    with losing_shuffle_output(spark) as affected_job_ids:
        actual = collect_sorted_tuples(job(spark, data_dir))
    assert affected_job_ids and actual == expected
