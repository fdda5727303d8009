"""Tests that recomputing lost shuffle output, as after executor loss, leaves results unchanged."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

import corpus_pipeline
from marginloom.llm import queries
from tests.support import sample_dir


@contextmanager
def losing_shuffles(spark) -> Iterator[None]:
    """Simulate executor loss by unregistering all map output once each new shuffle has output."""
    tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = Event()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keySet().mkString(" ").split()))

    def drop_map_outputs(seen_ids: set[int]) -> None:
        while not stop_event.wait(0.005):
            if started_ids := set(
                filter(tracker.getNumAvailableOutputs, get_shuffle_ids() - seen_ids)
            ):
                tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
                seen_ids |= started_ids

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs, get_shuffle_ids())
        try:
            yield
        finally:
            stop_event.set()
        future.result()


def collect_with_task_count(spark, query) -> tuple[Counter, int]:
    scheduler = spark._jsc.sc().taskScheduler()
    first_task_id = scheduler.newTaskId()
    rows = Counter(map(repr, query(spark, sample_dir("sf0.001")).collect()))
    return rows, scheduler.newTaskId() - first_task_id


@pytest.mark.parametrize(
    "query",
    [corpus_pipeline.run, queries.language_model_scores, queries.identified_languages],
)
def test_shuffle_loss_reruns_tasks_without_changing_results(spark, query):
    expected, baseline_task_count = collect_with_task_count(spark, query)
    with losing_shuffles(spark):
        actual, task_count = collect_with_task_count(spark, query)
    assert actual == expected
    assert task_count > baseline_task_count
