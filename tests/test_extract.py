"""Extraction in even key-range batches."""

import random
import tempfile
from collections import Counter

import pytest

from ferry.operators.sinks import Warehouse
from ferry.plans import extract


def check_ranges(batches, keys, most):
    """The promises of ``even_ranges``, for a list of keys (None for NULL)."""
    count, seen = Counter(keys), []
    for b in batches:
        own = [k for k in count if (b.batch_no == 1 if k is None else b.min_key is not None and b.min_key <= k <= b.max_key)]
        seen += own
        assert b.rows == sum(count[k] for k in own) and (len(own) == 1 or b.rows <= 2 * most)
    assert Counter(seen) == Counter(set(keys)) and [b.batch_no for b in batches] == list(range(1, len(batches) + 1))
    assert all(a.rows + b.rows > most for a, b in zip(batches, batches[1:]))
    known = [b for b in batches if b.min_key is not None]
    assert all(a.max_key < b.min_key for a, b in zip(known, known[1:]))


@pytest.mark.parametrize("seed", range(4))
def test_ranges_are_even_whatever_the_keys(spark, seed):
    rng = random.Random(seed)
    keys = [rng.choice([None, 7, 500, rng.randint(0, 1000), rng.randint(0, 20), rng.randint(10**12, 10**12 + 5)]) for _ in range(600)]
    most = rng.choice([5, 12, 40])
    table = spark.createDataFrame([(k,) for k in keys], "k long")
    batches = extract.even_ranges(table.repartition(3), "k", most).orderBy("batch_no").collect()
    check_ranges(batches, keys, most)
    assert extract.even_ranges(table.orderBy("k").coalesce(1), "k", most).orderBy("batch_no").collect() == batches


def test_a_stopped_extract_goes_on(spark, monkeypatch):
    monkeypatch.setattr(extract, "BATCHES_PER_JOB", 2)
    rows = [(k % 13 or None, f"v{k}") for k in range(100)]
    table = spark.createDataFrame(rows, "k long, v string")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    log, calls = wh.log, []

    def stop_later(entries, state):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        log(entries, state)

    monkeypatch.setattr(wh, "log", stop_later)
    with pytest.raises(RuntimeError):
        extract.extract(table, "k", 10, wh)
    stored = extract.extract(table, "k", 10, Warehouse(spark, wh.root))
    assert sorted(map(str, ((r.k, r.v) for r in stored.collect()))) == sorted(map(str, rows))
    assert wh.read_log().groupBy("load_id").count().where("count > 1").isEmpty()
    assert extract.extract(table.limit(0), "k", 10, Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))).count() == 0
