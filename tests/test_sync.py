"""Set-based sync of every write mode against a brute-force, delivery-by-delivery simulation."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import Row

from ferry.plans import sync
from ferry.sources.tables import DELIVERIES_SCHEMA, STORED_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, tzinfo=UTC)
PAYLOAD = ["record_key", "region_code", "status", "amount", "counter_u64", "note"]
KEYS = {"record_key": 0, "region_code": 1}

# Targets: id, mode, conflict_keys, update_cols, not_null_cols.
TARGETS = [
    (1, "append", ["record_key"], None, []),
    (2, "truncate_insert", ["record_key"], None, []),
    (3, "upsert", ["record_key"], None, ["record_key"]),
    (4, "upsert", ["record_key", "region_code"], ["status"], []),
    (5, "upsert", ["record_key"], [], []),
    (6, "insert", ["record_key"], None, []),
    (7, "insert", None, None, []),
    (8, "truncate_insert", ["record_key"], None, []),
]

_next_id = [1000]


def row(key, region="eu", status="open", amount="1.50", counter=1, note="n", delivery_id=None):
    if delivery_id is None:
        _next_id[0] += 1
        delivery_id = _next_id[0]
    return dict(delivery_id=delivery_id, record_key=key, region_code=region, status=status,
                amount=None if amount is None else Decimal(amount), counter_u64=Decimal(counter), note=note)


def deliveries_fixture():
    """(target, run, stream, batch_seq, attempt, minutes, rows) for a small, messy history."""
    big = 2 ** 63
    r_same = row(1, delivery_id=1)
    return [
        # append: batch 1, redelivered with the same rows, batch 2 twice with other content, a reject.
        (1, "r1", "s", 1, 1, 1, [r_same, row(2), row(None), row(2, counter=big)]),
        (1, "r1", "s", 1, 2, 2, [r_same]),
        (1, "r1", "s", 2, 1, 3, [row(3, delivery_id=7)]),
        (1, "r1", "s", 2, 2, 4, [row(3, delivery_id=7, status="other")]),
        (1, "r1", "s", 2, 3, 5, [row(3, delivery_id=7)]),
        # full refresh: 1, 2; restart 1, 2, 2 (same content) -> last refresh and the later ones.
        (2, "r1", "s", 1, 1, 1, [row(10), row(11)]),
        (2, "r1", "s", 2, 1, 2, [row(12)]),
        (2, "r2", "s", 1, 1, 3, [row(20), row(20, delivery_id=55), row(20, delivery_id=55)]),
        (2, "r2", "s", 2, 1, 4, [row(21, delivery_id=60)]),
        (2, "r2", "s", 2, 2, 5, [row(21, delivery_id=60)]),
        # upsert on record_key: update, insert, NULL key, replay, exact repeat inside a delivery.
        (3, "r1", "s", 1, 1, 1, [row(100, status="new", delivery_id=70), row(100, status="new", delivery_id=70),
                                 row(101, status="a"), row(None, status="nk")]),
        (3, "r1", "s", 2, 1, 2, [row(101, status="b", amount=None), row(102, status="c")]),
        (3, "r1", "s", 2, 2, 3, [row(101, status="b", amount=None), row(102, status="c")]),
        (3, "r1", "s", 3, 1, 4, [row(102, status="d", note="later")]),
        # composite key, only status updates; NULL region never matches.
        (4, "r1", "s", 1, 1, 1, [row(200, "eu", status="u1", note="x"), row(200, None, status="u2"),
                                 row(201, "us", status="new")]),
        # update_cols [] -> insert only.
        (5, "r1", "s", 1, 1, 1, [row(300, status="ignored"), row(301, status="fresh")]),
        # insert if absent, keyed: first delivery with a new key inserts all its rows with that key.
        (6, "r1", "s", 1, 1, 2, [row(400, status="dup1"), row(400, status="dup2"), row(401), row(None)]),
        (6, "r1", "s", 2, 1, 1, [row(400, status="earlier")]),
        (6, "r1", "s", 3, 1, 3, [row(402), row(401, status="blocked")]),
        # insert if absent, keyless: whole-row identity, NULLs equal.
        (7, "r1", "s", 1, 1, 1, [row(500, delivery_id=90), row(500, delivery_id=91), row(501, region=None)]),
        (7, "r1", "s", 2, 1, 2, [row(501, region=None, delivery_id=92), row(502)]),
        # full refresh target never refreshed (no batch 1): behaves like append.
        (8, "r1", "s", 2, 1, 1, [row(600)]),
        (8, "r1", "s", 2, 2, 2, [row(600)]),
    ]


TARGET_ROWS = [
    (1, row(1, status="stored")), (2, row(9, status="gone")), (3, row(100, status="old")),
    (3, row(100, status="old2")), (3, row(None, status="nullkey")), (4, row(200, "eu", status="s", note="keep")),
    (4, row(200, None, status="nul")), (5, row(300, status="kept")), (6, row(401, status="have")),
    (7, row(500)), (8, row(599)),
]


def _delivery_rows():
    out = []
    for tid, run, stream, seq, attempt, minute, rows in deliveries_fixture():
        for i, r in enumerate(rows):
            d = {f.name: None for f in DELIVERIES_SCHEMA.fields}
            d.update(r)
            d.update(target_id=tid, run_id=run, stream_id=stream, batch_seq=seq, attempt=attempt,
                     row_num=i if "delivery_id" not in r or r["delivery_id"] > 999 else r["delivery_id"],
                     delivered_at=T0 + dt.timedelta(minutes=minute))
            out.append(d)
    return out


def _stored_row(tid, r):
    d = {f.name: None for f in STORED_SCHEMA.fields}
    d.update({k: r[k] for k in PAYLOAD})
    d["counter_u64"] = int(r["counter_u64"])
    d.update(target_id=tid, load_id="initial")
    return d


def _frames(spark):
    targets = spark.createDataFrame(
        [(t, f"p.d.t{t}", m, k, u, nn, 38, 9, T0) for t, m, k, u, nn in TARGETS],
        "target_id bigint, target_name string, write_mode string, conflict_keys array<string>, "
        "update_cols array<string>, not_null_cols array<string>, amount_precision int, amount_scale int, "
        "created_at timestamp",
    )
    deliveries = spark.createDataFrame([Row(**d) for d in _delivery_rows()], DELIVERIES_SCHEMA)
    target_rows = spark.createDataFrame([Row(**_stored_row(t, r)) for t, r in TARGET_ROWS], STORED_SCHEMA)
    return targets, deliveries, target_rows


# ---------------------------------------------------------------------------
# Brute force: apply deliveries one by one, exactly as the write modes read.
# ---------------------------------------------------------------------------

def _rejected(r, tcfg):
    if r["counter_u64"] is not None and r["counter_u64"] >= 2 ** 63:
        return True
    return any(r.get(c) is None for c in tcfg[4])


def _report(tid, r):
    return (tid, r["record_key"], r["region_code"], r["status"], r["amount"],
            None if r["counter_u64"] is None else int(r["counter_u64"]), r["note"])


def simulate():
    cfg = {t[0]: t for t in TARGETS}
    stored = {t: [dict(r) for tt, r in TARGET_ROWS if tt == t] for t in cfg}
    by_target = {}
    for tid, run, stream, seq, attempt, minute, rows in deliveries_fixture():
        by_target.setdefault(tid, []).append((minute, run, stream, seq, attempt, rows))
    result = []
    for tid, ds in by_target.items():
        mode, keys, upd = cfg[tid][1], cfg[tid][2], cfg[tid][3]
        ds.sort(key=lambda d: d[:5])
        seen = set()
        rows_now = stored[tid]
        starts = [i for i, d in enumerate(ds) if d[3] == 1] if mode == "truncate_insert" else []
        for i, (minute, run, stream, seq, attempt, rows) in enumerate(ds):
            content = (run, stream, seq, tuple(sorted(Counter(
                tuple(sorted((k, str(v)) for k, v in r.items())) for r in rows).items())))
            if mode == "truncate_insert" and starts:
                if i < starts[-1]:
                    continue
                if i == starts[-1]:
                    rows_now, seen = [], set()
            if content in seen:
                continue
            seen.add(content)
            good = [r for r in rows if not _rejected(r, cfg[tid])]
            if mode in ("append", "truncate_insert"):
                rows_now = rows_now + [dict(r) for r in good]
            elif mode == "upsert":
                uniq = list({r["delivery_id"]: r for r in good}.values())
                cols = [c for c in PAYLOAD if c not in keys] if upd is None else upd
                for r in uniq:
                    key = [r[k] for k in keys]
                    hits = [t for t in rows_now if None not in key and [t[k] for k in keys] == key]
                    for t in hits:
                        for c in cols:
                            t[c] = r[c]
                    if not hits:
                        rows_now = rows_now + [dict(r)]
            elif keys is not None:
                present = {tuple(t[k] for k in keys) for t in rows_now}
                rows_now = rows_now + [dict(r) for r in good
                                       if None in [r[k] for k in keys] or tuple(r[k] for k in keys) not in present]
            else:
                ident = lambda r: tuple(str(r[c]) for c in PAYLOAD)
                present = {ident(t) for t in rows_now}
                for r in good:
                    if ident(r) not in present:
                        present.add(ident(r))
                        rows_now = rows_now + [dict(r)]
        stored[tid] = rows_now
    for tid, rows in stored.items():
        result.extend(_report(tid, r) for r in rows)
    return Counter(result)


def _got(df):
    return Counter(
        (r.target_id, r.record_key, r.region_code, r.status, r.amount, r.counter_u64, r.note)
        for r in df.select("target_id", "record_key", "region_code", "status", "amount", "counter_u64", "note").collect()
    )


@pytest.fixture(scope="module")
def prepared(spark):
    targets, deliveries, target_rows = _frames(spark)
    return targets, target_rows, sync.prepare(deliveries, targets)


def test_every_mode_matches_sequential_application(prepared):
    targets, target_rows, p = prepared
    expected = simulate()
    got = _got(sync.sync_all(p, targets, target_rows))
    assert got == expected


@pytest.mark.parametrize("mode,fn", [
    ("append", sync.sync_append), ("truncate_insert", sync.sync_full_refresh),
    ("insert", sync.sync_insert_if_absent),
])
def test_each_mode_alone(prepared, mode, fn):
    targets, target_rows, p = prepared
    ids = {t[0] for t in TARGETS if t[1] == mode}
    expected = Counter({k: v for k, v in simulate().items() if k[0] in ids})
    assert _got(fn(p, targets, target_rows)) == expected


@pytest.mark.parametrize("hot_key_rows", [1_000_000, 1])
def test_upsert_alone(prepared, hot_key_rows):
    targets, target_rows, p = prepared
    ids = {t[0] for t in TARGETS if t[1] == "upsert"}
    expected = Counter({k: v for k, v in simulate().items() if k[0] in ids})
    got = sync.sync_upsert(p, targets, target_rows, hot_key_rows=hot_key_rows).stored
    assert _got(got) == expected


def test_differing_rows_with_one_key_fail_upsert(spark):
    targets, deliveries, target_rows = _frames(spark)
    bad = [Row(**{**d, "status": "changed", "delivery_id": 99999}) for d in _delivery_rows()
           if d["target_id"] == 3 and d["record_key"] == 102 and d["batch_seq"] == 3]
    extra = spark.createDataFrame(bad, DELIVERIES_SCHEMA)
    p = sync.prepare(deliveries.unionByName(extra), targets)
    with pytest.raises(sync.DuplicateKeyError):
        sync.sync_upsert(p, targets, target_rows)


def simulate_upsert_counts():
    """Per upsert target: (applied, skipped, inserted, updated, rows_after), one delivery at a time."""
    cfg = {t[0]: t for t in TARGETS}
    out = {}
    for tid, t in cfg.items():
        if t[1] != "upsert":
            continue
        keys, upd = t[2], t[3]
        cols = [c for c in PAYLOAD if c not in keys] if upd is None else upd
        rows_now = [dict(r) for tt, r in TARGET_ROWS if tt == tid]
        ds = sorted((m, run, st, seq, att, rows) for t2, run, st, seq, att, m, rows in deliveries_fixture() if t2 == tid)
        seen, applied, skipped, inserted, updated = set(), 0, 0, 0, 0
        for m, run, st, seq, att, rows in ds:
            content = (run, st, seq, tuple(sorted(Counter(
                tuple(sorted((k, str(v)) for k, v in r.items())) for r in rows).items())))
            if content in seen:
                skipped += 1
                continue
            seen.add(content)
            applied += 1
            good = [r for r in rows if not _rejected(r, t)]
            for r in {r["delivery_id"]: r for r in good}.values():
                key = [r[k] for k in keys]
                hits = [x for x in rows_now if None not in key and [x[k] for k in keys] == key]
                if hits:
                    updated += len(hits) if cols else 0
                    for x in hits:
                        for c in cols:
                            x[c] = r[c]
                else:
                    inserted += 1
                    rows_now.append(dict(r))
        out[tid] = (applied, skipped, inserted, updated, len(rows_now))
    return out


def test_merge_outcomes_match_sequential_counts(prepared):
    targets, target_rows, p = prepared
    got = {r.target_id: (r.applied, r.skipped, r.inserted, r.updated, r.rows_after)
           for r in sync.merge_outcomes(p, targets, target_rows).collect()}
    assert got == simulate_upsert_counts()


def test_incremental_sync_into_one_warehouse(spark):
    import os
    import tempfile

    from pyspark.sql import functions as F

    from ferry.operators.sinks import Warehouse
    from ferry.plans.jobs import store_sync

    targets, deliveries, target_rows = _frames(spark)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    early = deliveries.where(F.col("delivered_at") <= F.lit(T0 + dt.timedelta(minutes=2)))
    p1 = sync.prepare(early, targets)
    store_sync(spark, wh, p1, sync.sync_all(p1, targets, target_rows), None)
    p2 = sync.prepare(deliveries, targets)
    full = sync.sync_all(p2, targets, target_rows)
    store_sync(spark, wh, p2, full, None)
    assert _got(wh.read_targets()) == _got(full) == simulate()
    # A third run over the same deliveries commits nothing new and changes nothing.
    before = wh.committed().count()
    store_sync(spark, wh, p2, full, None)
    assert wh.committed().count() == before
    assert _got(wh.read_targets()) == simulate()
    assert os.path.isdir(wh.tables)


def test_refresh_to_empty_empties_the_published_target(spark):
    import tempfile

    from pyspark.sql import functions as F

    from ferry.operators.sinks import Warehouse
    from ferry.plans.jobs import store_sync

    targets, deliveries, target_rows = _frames(spark)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    p1 = sync.prepare(deliveries, targets)
    store_sync(spark, wh, p1, sync.sync_all(p1, targets, target_rows), None)
    assert wh.read_targets().where(F.col("target_id") == 2).count() > 0
    # A restart of target 2 whose batch 1 holds only a rejected row: the refresh leaves it empty.
    restart = [Row(**{**d, "run_id": "r3", "attempt": 1, "batch_seq": 1, "counter_u64": Decimal(2 ** 63),
                      "delivered_at": T0 + dt.timedelta(hours=1)})
               for d in _delivery_rows() if d["target_id"] == 2][:1]
    more = deliveries.unionByName(spark.createDataFrame(restart, DELIVERIES_SCHEMA))
    p2 = sync.prepare(more, targets)
    store_sync(spark, wh, p2, sync.sync_all(p2, targets, target_rows), None)
    assert wh.read_targets().where(F.col("target_id") == 2).count() == 0
    assert wh.read_targets().where(F.col("target_id") == 1).count() > 0


def test_an_upsert_finds_the_last_row_of_each_key_once(spark):
    targets, deliveries, target_rows = _frames(spark)
    stored = sync.sync_upsert(sync.prepare(deliveries, targets), targets, target_rows).stored
    assert stored._jdf.queryExecution().optimizedPlan().toString().count("max_by(") == 1
