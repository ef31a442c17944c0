"""Exact copies, near copies and repeated passages, against plain versions in Python."""

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from ferry.llm import simhash
from ferry.llm.components import components
from ferry.llm.exact_dedup import exact_duplicates
from ferry.llm.line_dedup import drop_repeated_passages, shared_lines
from ferry.llm.simhash import near_duplicate_groups, trie_links

SCHEMA = "doc_id long, text string, kept string, border int"
ODD = [None, "", " ", "\t\n", "a b", "a  b", "a\x0bb", "a b", "A b", "ünïcode 😀 text", "x" * 70_000, "x" * 70_000 + "y"]


def rows(seed, n=300):
    rng = random.Random(seed)
    texts = ODD + [" ".join(rng.choice("ab cd ef gh".split()) for _ in range(rng.randint(1, 4))) for _ in range(20)]
    ids = rng.sample(range(10_000), n)
    out = [(i, rng.choice(texts), "extra", 1) for i in ids]
    return out + [(i, "the same text", None, None) for i in range(20_000, 20_000 + n)]


def test_exact_copies_equal_grouping_by_text(spark):
    data = rows(1)
    groups = {}
    for i, text, *_ in data:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    got = exact_duplicates(spark.createDataFrame(data, SCHEMA).repartition(5))
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {tuple(r) for r in got.collect()} == want


def test_exact_copies_of_repeated_rows_and_null_ids(spark):
    data = [(1, "a", None, None)] * 3 + [(None, "a", None, None), (None, "b", None, None), (None, "b", None, None)]
    got = exact_duplicates(spark.createDataFrame(data, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 0, 2, False), (0, 0, 2, True), (0, 1, 4, False), (1, 1, 4, False), (1, 1, 4, False), (1, 1, 4, True)]


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_near_copies_equal_all_pairs(spark):
    rng = random.Random(2)
    base = [[rng.choice("alpha beta gamma delta eps zeta eta".split()) for _ in range(300)] for _ in range(12)]
    data = rows(3, 40)
    for k in range(150):
        words = list(base[k % 12])
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(["Other", "ÄRGER", "word"])
        data.append((30_000 + k, " ".join(words), None, None))
    codes = {i: fingerprint(t) for i, t, *_ in data}
    want = smallest_reachable(codes, [(a, b) for a, b in combinations(codes, 2) if (codes[a] ^ codes[b]).bit_count() <= 4])
    got = near_duplicate_groups(spark.createDataFrame(data, SCHEMA)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{c:016x}", want[i]) for i, c in codes.items()}
    assert len(set(want.values())) < len(set(codes.values()))


def test_trie_finds_every_close_pair():
    rng = np.random.default_rng(4)
    codes = rng.integers(0, 1 << 63, 40, np.uint64)
    flips = (np.uint64(1) << rng.integers(0, 64, (900, 5), np.uint64))
    codes = np.unique(np.concatenate((codes, np.bitwise_xor.reduce(flips, 1) ^ rng.choice(codes, 900))))
    want = {(i, j) for i, j in combinations(range(len(codes)), 2) if (int(codes[i]) ^ int(codes[j])).bit_count() <= 4}
    found = [p for i, j in trie_links(codes, 0, 4) for p in zip(i.tolist(), j.tolist())]
    assert set(found) == want and len(found) == len(want)


def test_some_choice_of_blocks_agrees_for_every_close_pair():
    rng = random.Random(5)
    for count in (10, 10**9, 10**12):
        tables = simhash._block_choices(count, 4)
        for _ in range(200):
            differ = {63 - b for b in rng.sample(range(64), 4)}
            assert any(not differ & {b for s, n in _first(ranges, fixed) for b in range(s, s + n)} for fixed, ranges in tables)


def _first(ranges, fixed):
    out = []
    for start, length in ranges:
        if fixed <= 0:
            return out
        out.append((start, length))
        fixed -= length
    return out


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(7, 7)]
    random.Random(6).shuffle(chain)
    got = {r.node: r.root for r in components(spark.createDataFrame(chain, "u long, v long")).collect()}
    assert got == {**{i: 100 for i in range(101, 161)}, **{i: 5 for i in range(200, 260)}}


def words(name, n):
    return " ".join(f"{name}{i}" for i in range(n))


def test_passages_go_from_later_documents_only(spark):
    passage = f"{words('p', 30)}\n\n{words('q', 25)}"
    other = words("r", 60)
    data = [
        (1, f"start\n{passage}\nend", "k", 1),
        (2, f"own line\n{passage}\nmore", "k", 1),
        (3, f"{other}\n{words('own', 40)}", "k", 1),
        (4, f"{other}\nnew\n{passage}\n{other}", "k", 1),  # another order, and one passage twice
        (5, f"start\n{passage}\nend", "k", 1),
        (6, "start\nend", "k", 1),  # short lines are no passage
        (7, None, "k", 1), (8, "", "k", 1), (None, passage, "k", 1),
    ]
    got = {r.doc_id: r for r in drop_repeated_passages(spark.createDataFrame(data, SCHEMA)).collect()}
    assert {i: got[i].text for i in got} == {
        1: data[0][1], 2: "own line\n\nmore", 3: data[2][1], 4: "new\n", 5: "", 6: "start\nend", 7: None, 8: "", None: passage}
    assert got[4].removed_from == [1, 3] and got[1].removed_lines == 0


def test_shared_lines_needs_a_long_enough_block():
    assert shared_lines([1, 2, 3], [9, 1, 2, 8, 3], [5, 10, 10, 5, 10], 20) == [1, 2]
    assert shared_lines([1, 2], [1, 2], [5, 5], 20) == []


def test_shared_lines_finds_passages_that_moved_or_repeat():
    passage, short = 7, 1
    assert shared_lines([passage, short], [short, passage], [3, 50], 30) == [1]
    assert shared_lines([2, passage, 3, passage, 4], [5, passage, 6], [9, 50, 9], 30) == [1]
    assert shared_lines([2, 7, 8, 9, 3, 7, 8, 9, 4], [5, 7, 8, 9, 6], [9, 20, 20, 2, 9], 30) == [1, 2, 3]
    assert shared_lines([passage, 2, passage, short], [passage, short], [30, 3], 30) == [0, 1]


def test_shared_lines_leaves_no_common_passage():
    rng = random.Random(7)
    for _ in range(300):
        size = [rng.randint(1, 12) for _ in range(9)]
        old, new = ([rng.randrange(9) + 1 for _ in range(rng.randint(0, 25))] for _ in range(2))
        cut = shared_lines(old, new, [size[x - 1] for x in new], 20)
        left = [x for k, x in enumerate(new) if k not in cut]
        runs = {tuple(old[i:j]) for i, j in combinations(range(len(old) + 1), 2)}
        assert all(set(range(i, j)) <= set(cut) for i, j in combinations(range(len(new) + 1), 2)
                   if tuple(new[i:j]) in runs and sum(size[x - 1] for x in new[i:j]) >= 20)
        assert not any(tuple(left[i:j]) in runs and sum(size[x - 1] for x in left[i:j]) >= 20
                       for i, j in combinations(range(len(left) + 1), 2))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(none).count() == 0
    assert near_duplicate_groups(none).count() == 0
    assert drop_repeated_passages(none).select(F.count("*")).first()[0] == 0
