"""Concurrent log writers never lose an entry or reuse a sequence number."""

from __future__ import annotations

from functools import partial
from threading import Barrier

import pytest
from seriesflow.workspace import run_concurrently_as_futures, run_concurrently
from tests.builders import make_dataframe, hour

SITE_IDS = [1, 1, 2, 2]


def site(spark, site_id):
    return make_dataframe(spark, "site_id bigint", [(site_id,)])


def with_start_barrier(*actions):
    """Wrap the actions so that each waits on a shared barrier before running."""
    barrier = Barrier(len(actions))

    def wait_and_run(action):
        barrier.wait()
        return action()

    return [partial(wait_and_run, action) for action in actions]


def inject_concurrent_action(monkeypatch, target, method_name, concurrent_action):
    """Patch a method to run `concurrent_action` once, just before its next call."""
    original = getattr(target, method_name)

    def wrapper(*args, **kwargs):
        monkeypatch.setattr(target, method_name, original)
        concurrent_action()
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, wrapper)


def test_exactly_one_concurrent_writer_creates_file(spark, warehouse):
    for i in range(20):
        path = warehouse.path(f"file-{i}")
        writers = with_start_barrier(
            *(partial(path.create_text, str(n)) for n in range(6))
        )
        errors = [
            future.exception()
            for future in run_concurrently_as_futures(spark, *writers)
        ]
        assert sum(isinstance(error, FileExistsError) for error in errors) == 5
        assert path.read_text() == str(errors.index(None))
    assert len(warehouse.path("").children()) == 20


def log_concurrently(spark, log, n_entries):
    def append_entries(site_id):
        for i in range(n_entries):
            log.append(site_id, "it's started", hour(i).replace(microsecond=7))

    run_concurrently(
        spark,
        *with_start_barrier(
            *(partial(append_entries, site_id) for site_id in SITE_IDS)
        ),
    )
