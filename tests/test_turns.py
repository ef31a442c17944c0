"""Runs that work on the same tables at the same time."""

import tempfile
import threading
import time

from pyspark import InheritableThread

from ferry.operators import turns
from ferry.operators.sinks import Warehouse
from ferry.plans.loadonce import load_once


def at_once(*work):
    """Run all functions in threads of their own and raise what any of them raised."""
    errors = []

    def guarded(f):
        try:
            f()
        except Exception as e:
            errors.append(e)

    threads = [InheritableThread(target=guarded, args=(f,)) for f in work]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    if errors:
        raise errors[0]


def test_one_writer_at_a_time(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inside, seen = threading.Lock(), []

    def write():
        for _ in range(3):
            with turns.turn(spark, folder) as number:
                assert inside.acquire(blocking=False)
                seen.append(number)
                time.sleep(0.05)
                inside.release()

    at_once(write, write, write)
    assert sorted(seen) == list(range(1, 10))


def test_the_turn_of_a_dead_writer_passes_on(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert turns._Folder(spark, folder).create("1")  # a writer that never ended
    start = time.monotonic()
    with turns.turn(spark, folder, lease=1.0) as number:
        assert number == 2 and time.monotonic() - start >= 1.0
        taken = []
        other = InheritableThread(target=lambda: [taken.append(n) for n in _take(spark, folder)])
        other.start()
        time.sleep(3)  # longer than the lease, but this writer shows that it is alive
        assert not taken
    other.join()
    assert taken == [3]


def _take(spark, folder):
    with turns.turn(spark, folder, lease=1.0) as number:
        return [number]


def test_one_batch_loaded_twice_at_once_lands_once(spark):
    schema = "target_id long, run_id string, stream_id string, batch_seq long, arrival int, v string"
    batch = spark.createDataFrame([(1, "r", "s", 1, 1, v) for v in "aab"], schema)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    identity = ["target_id", "run_id", "stream_id", "batch_seq"]
    at_once(*[lambda: load_once(batch, identity, "arrival", Warehouse(spark, wh.root))] * 2)
    assert sorted(r.v for r in wh.read_targets().collect()) == ["a", "a", "b"]
