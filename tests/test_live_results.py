"""The live result stream over a small feed that goes quiet."""

import time
from types import SimpleNamespace

import pytest
from pyspark.sql import Row
from jamsight.operators.messages import decode_messages
from jamsight.operators.scoring import Cluster, ModelBundle
from jamsight.operators.windows import window_street_totals
from jamsight.streaming.live_results import ClosingWindows

MODEL = ModelBundle((Cluster(0, -1.0, "LOW"), Cluster(1, 0.5, "MEDIUM"), Cluster(2, 2.0, "HIGH")), 4.0, 2.0)


class State:
    """A list or value state in memory."""

    def __init__(self):
        self.value = None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def appendList(self, rows):
        self.value = (self.value or []) + rows

    def clear(self):
        self.value = None


def test_a_window_closes_from_plain_rows():
    totals, progress, timers = State(), State(), []
    handle = SimpleNamespace(getListState=lambda *a: totals, getValueState=lambda *a: progress, registerTimer=timers.append)
    clock = SimpleNamespace(getCurrentProcessingTimeInMs=lambda: 50_000, getCurrentWatermarkInMs=lambda: 20_000)
    windows = ClosingWindows(10_000, 5_000, 0)
    windows.init(handle)
    # Made-up totals of one window, which come in two batches.
    for batch in ([("A", 3.0, 2, 7), ("B", 1.0, 1, 9)], [("A", 2.0, 1, 5)]):
        rows = [Row(street=s, severity_sum=v, event_count=n, first_seen=t) for s, v, n, t in batch]
        assert list(windows.handleInputRows((0, 4), iter(rows), clock)) == []
    assert timers == [55_000]
    closed, = windows.handleExpiredTimer((0, 4), clock, None)
    assert (closed.window_start, closed.bucket) == (0, 4) and closed.latency_seconds >= 0
    assert sorted(map(tuple, closed.streets)) == [("A", 5.0, 3, 5), ("B", 1.0, 1, 9)]
    assert totals.value is None and progress.value is None
