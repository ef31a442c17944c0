"""Exact-text jobs against brute-force Python versions built with json.dumps and hashlib."""

import base64
import datetime as dt
import hashlib
import json
import math
import os
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ferry.plans import jobs


def dumps(v) -> str:
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def safe(v, sort_maps=False):
    """JSON-safe value, as the loading rules define it."""
    if v is None or isinstance(v, (bool, int, str)):
        return v
    if isinstance(v, float):
        return v if math.isfinite(v) else None
    if isinstance(v, Decimal):
        return format(v, "f")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, bytes):
        return base64.b64encode(v).decode()
    if isinstance(v, dict):
        return {k: safe(x, sort_maps) for k, x in v.items()}
    if isinstance(v, list):
        if v and isinstance(v[0], tuple):
            items = sorted(v) if sort_maps else v
            return {str(k): safe(x, sort_maps) for k, x in items}
        return [safe(x, sort_maps) for x in v]
    raise TypeError(type(v))


def safe_col(name, v, sort_maps=False):
    """Like ``safe``, knowing that ``attrs`` is a map (an empty map reads as an empty list)."""
    if name == "attrs" and v is not None:
        items = sorted(v) if sort_maps else v
        return {str(k): safe(x) for k, x in items}
    return safe(v, sort_maps)


def h15(text: str) -> int:
    return int(hashlib.sha256(text.encode()).hexdigest()[:15], 16)


@pytest.fixture(scope="module")
def deliveries(sf01):
    return pq.read_table(os.path.join(sf01, "deliveries.parquet")).to_pylist()


def test_jsonify_nested_matches_python(spark, sf01, deliveries):
    got = {(r.delivery_id, r.attempt, r.row_num): (r.tags, r.attrs, r.geo, r.lines)
           for r in jobs.jsonify_nested_deliveries(spark, sf01).collect()}
    for d in deliveries:
        want = tuple(None if d[c] is None else dumps(safe_col(c, d[c])) for c in ("tags", "attrs", "geo", "lines"))
        assert got[(d["delivery_id"], d["attempt"], d["row_num"])] == want


def test_fingerprints_and_load_ids_match_python(spark, sf01, deliveries):
    targets = {t["target_id"]: t for t in pq.read_table(os.path.join(sf01, "targets.parquet")).to_pylist()}
    cols = [c for c in deliveries[0] if c not in ("attempt", "delivered_at")]
    per = defaultdict(lambda: [0, 0, None])
    for d in deliveries:
        k = (d["target_id"], d["run_id"], d["stream_id"], d["batch_seq"], d["attempt"])
        text = dumps([safe_col(c, d[c], sort_maps=True) for c in cols])
        per[k][0] += 1
        per[k][1] += h15(text)
        per[k][2] = d["delivered_at"]
    streams = defaultdict(list)
    for k, (_, _, at) in per.items():
        streams[k[:3]].append((at, k[3], k[4], k))
    epoch = {}
    for ks in streams.values():
        starts = 0
        for at, seq, att, k in sorted(ks):
            starts += seq == 1
            epoch[k] = starts - 1 if targets[k[0]]["write_mode"] == "truncate_insert" else 0
    got = {(r.target_id, r.run_id, r.stream_id, r.batch_seq, r.attempt): (r.epoch, r.rows, int(r.content_sum), r.load_id)
           for r in jobs.fingerprint_batches(spark, sf01).collect()}
    assert len(got) == len(per)
    for k, (rows, s, _) in per.items():
        e = str(epoch[k]) if targets[k[0]]["write_mode"] == "truncate_insert" and k[3] > 1 else ""
        lid = hashlib.sha256(f"{k[1]}|{k[2]}|{k[3]}|{e}|{rows}:{s}".encode()).hexdigest()[:32]
        assert got[k] == (epoch[k], rows, s, lid)


def test_target_content_fingerprint_matches_python(spark, sf01):
    rows = pq.read_table(os.path.join(sf01, "target_rows.parquet")).to_pylist()
    want = defaultdict(lambda: [0, 0])
    for r in rows:
        text = dumps([safe(v) for c, v in r.items() if c != "load_id"])
        want[r["target_id"]][0] += 1
        want[r["target_id"]][1] += h15(text)
    got = {r.target_id: [r.rows, int(r.content_sum)] for r in jobs.target_content_fingerprint(spark, sf01).collect()}
    assert got == dict(want)


def test_embeddings_json_matches_python(spark, sf01):
    rows = pq.read_table(os.path.join(sf01, "embeddings.parquet")).to_pylist()
    got = {r.vec_id: r.embedding_json for r in jobs.embeddings_json(spark, sf01).collect()}
    for r in rows:
        want = None if r["embedding"] is None else dumps([safe(x) for x in r["embedding"]])
        assert got[r["vec_id"]] == want


def test_conversations_json_matches_python(spark, sf01):
    rows = pq.read_table(os.path.join(sf01, "conversations.parquet")).to_pylist()
    by = defaultdict(list)
    for r in rows:
        by[r["conv_id"]].append(r)
    got = {r.conv_id: (r.n_turns, r.turns_json) for r in jobs.conversations_nested_json(spark, sf01).collect()}
    for cid, turns in by.items():
        turns.sort(key=lambda t: (t["turn"], t["role"] or "", t["text"] or ""))
        want = dumps([{"turn": t["turn"], "role": t["role"], "text": t["text"]} for t in turns])
        assert got[cid] == (len(turns), want)


def test_orders_with_lineitems_json_matches_python(spark, sf01):
    orders = pq.read_table(os.path.join(sf01, "orders.parquet"), columns=["o_orderkey"]).to_pylist()
    lines = pq.read_table(os.path.join(sf01, "lineitem.parquet")).to_pylist()
    by = defaultdict(list)
    fields = ["l_linenumber", "l_partkey", "l_quantity", "l_extendedprice", "l_shipdate"]
    for li in lines:
        by[li["l_orderkey"]].append(tuple(li[f] for f in fields))
    got = {r.o_orderkey: (r.n_lines, r.lines_json) for r in jobs.orders_with_lineitems_json(spark, sf01).collect()}
    for o in orders:
        ls = sorted(by.get(o["o_orderkey"], []))
        want = dumps([dict(zip(fields, [safe(v) for v in li])) for li in ls])
        assert got[o["o_orderkey"]] == (len(ls), want)


def test_sync_index_uses_the_same_load_ids(spark, sf01):
    from ferry.plans import sync
    from ferry.sources.tables import read_deliveries

    targets = spark.read.parquet(os.path.join(sf01, "targets.parquet"))
    p = sync.prepare(read_deliveries(spark, os.path.join(sf01, "deliveries.parquet")), targets)
    cols = ["target_id", "run_id", "stream_id", "batch_seq", "attempt", "epoch", "rows", "content_sum", "load_id"]
    got = sorted(tuple(r) for r in p.index.select(*cols).collect())
    want = sorted(tuple(r) for r in jobs.fingerprint_batches(spark, sf01).select(*cols).collect())
    assert got == want
