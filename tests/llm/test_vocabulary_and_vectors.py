"""Source divergence, unpadded sequences and whitening, against plain versions in Python."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from ferry.llm import divergence, length_buckets, whitening

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(rows, min_docs, top):
    """The same audit with dictionaries."""
    rows = [(t or "", lang or "", source or "") for t, lang, source in rows]
    out = set()
    for lang in {r[1] for r in rows}:
        counts, texts = {}, Counter()
        for text, own, source in rows:
            if own == lang:
                terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text)]
                counts.setdefault(source, Counter()).update(terms)
                texts.update(set(terms))
        kept = [t for t, n in texts.items() if n >= min_docs]

        def shares(count):
            whole = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // whole for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        usual = shares(sum(counts.values(), Counter()))
        p = {source: shares(c) for source, c in counts.items()}
        for source in counts:
            pairs = {o: sum(apart(p[source][t], p[o][t]) for t in kept) for o in counts if o != source}
            terms = {t: apart(p[source][t], usual[t]) for t in kept if counts[source][t] and p[source][t] > usual[t]}
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                best = sorted(found.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(best, 1)}
    return out


def test_source_divergence_equals_plain_counts(spark, monkeypatch):
    rng = random.Random(1)
    words = ["a", "The", "THE", "the", "sevenle", "eightlet", "ninelette", "sixteen_letters", "abcdefghijklmnop", "abcdefghijklmnopq",
             "donaudampfschifffahrtsgesellschaft", "é", "É", "日本語日本語日本語", "😀", "x1y", "ab-cd", "don't", " ", "K"]
    rows = [(rng.choice([" ", "", "\n", "1"]).join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "de", None]),
             rng.choice(["web", "books", "Wiki", "ünlü", None])) for _ in range(300)]
    rows += [(None, "en", "empty"), ("", "xx", "one"), ("rare words", "xx", "two"), ("é" * 40_000, "en", "web")] + [("the same", "en", "web")] * 30
    table = spark.createDataFrame([(*r, "clash") for r in rows], "text string, lang string, source string, term string").repartition(3)
    want = plain_divergence(rows, 10, 10)
    assert {tuple(r) for r in divergence.source_divergence(table).collect()} == want
    assert divergence.source_divergence(table.limit(0)).count() == 0


def test_many_sources_are_compared_in_blocks():
    """Blocks of sources and of terms do not change the sums."""
    import pyarrow as pa

    rng = np.random.default_rng(2)
    base = rng.integers(1, 50, 7)
    rows = [("en", b, f"t{t:03d}", s, int(rng.integers(1, 10**9))) for t in range(40) for s in sorted(rng.choice(7, 3, replace=False)) for b in (0,)]
    full = np.tile(base, (40, 1))
    for _, _, t, s, p in rows:
        full[int(t[1:]), s] = p
    want = ((full[:, :, None] - full[:, None, :]) ** 2 // (full[:, :, None] + full[:, None, :])).sum(0)
    old = divergence.SOURCE_BLOCK, divergence.CELLS
    try:
        divergence.SOURCE_BLOCK, divergence.CELLS = 3, 50
        rows = [(lang, b, *rest) for b in range(3) for lang, _, *rest in rows]
        columns = dict(zip(("lang", "block", "term", "number", "share"), map(list, zip(*rows))))
        columns["number"] = [int(n) for n in columns["number"]]
        batch = pa.RecordBatch.from_pydict(columns)
        shared = type("Shared", (), {"value": {"en": base}})()
        got = np.zeros((7, 7), np.int64)
        for part in divergence._add_up(iter([batch.slice(i, 11) for i in range(0, batch.num_rows, 11)]), shared):
            np.add.at(got, (part.column("number").to_numpy(), part.column("other").to_numpy()), part.column("value").to_numpy())
    finally:
        divergence.SOURCE_BLOCK, divergence.CELLS = old
    assert (got == want).all()


@pytest.fixture(scope="module")
def byte_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_unpadded_sequences_rebuild_the_token_ids(spark, sf0001, byte_tokenizer, tmp_path):
    texts = [None, "", " ", "a  b\n\n c", "é" * 3000, "日本語 😀 don't", "a <|endoftext|> b", "word " * 9000, "x" * 5000]
    texts += [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    data = [(i, t, "clash") for i, t in enumerate(texts)] + [(1, "", "clash"), (None, "no name", "clash")]
    cut = length_buckets.cut_documents(spark.createDataFrame(data, "doc_id long, text string, length string"), byte_tokenizer, 256, keep_ids=True)
    got = cut.toPandas()
    assert got["sequence_id"].is_unique and (got["offset"] == 0).all()
    assert set(got["length"]) <= {1 << k for k in range(9)} and (got["ids"].map(zlib.crc32) == got["ids_crc32"]).all()
    whole = Tokenizer.from_file(byte_tokenizer)
    for i, text, _ in data[:-2]:
        own = got[got["doc_id"] == i].drop_duplicates("start").sort_values("start")
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        assert set(own["doc_tokens"]) == {len(ids)} and own["start"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]]
        assert (own["length"] < 256).sum() == bin(len(ids) % 256).count("1")
    assert (got["doc_id"] == 1).sum() == 2 and got["doc_id"].isna().any()

    length_buckets.write_buckets(cut, str(tmp_path / "buckets"))
    back = spark.read.parquet(str(tmp_path / "buckets")).toPandas()
    assert len(back) == len(got) and (back["ids"].map(len) == 4 * back["length"].astype(int)).all()
    assert length_buckets.cut_documents(spark.createDataFrame([], "doc_id long, text string"), byte_tokenizer).count() == 0
    with pytest.raises(ValueError):
        length_buckets.cut_documents(cut, byte_tokenizer, capacity=100)


VECTORS = "vec_id long, embedding array<float>, n string"


def test_whitening_equals_eigenvectors(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 12)) * np.array([9, 5, 5, 4, 3, 2, 1, 1, 1, 1, .5, .1])
    x[:, 11] = x[:, 0]  # one direction without variance
    data = [(i, v.tolist(), "clash") for i, v in enumerate(x.astype(np.float32))]
    data += [(7, data[7][1], "clash"), (None, data[8][1], "clash")]
    odd = [(900, None, ""), (901, [1.0, None] * 6, ""), (902, [math.nan] * 12, ""), (903, [-math.inf] * 12, ""), (904, [], ""),
           (905, [3e38] * 12, ""), (906, [1.0, 2.0], "")]
    got = whitening.whiten(spark.createDataFrame(data + odd, VECTORS).repartition(3), components=12).toPandas()
    whole = np.floor(1024 * np.array([d[1] for d in data])).astype(int) + 100_000
    n = len(whole)
    e, v = np.linalg.eigh(np.cov(whole.T, bias=True))
    e, v = e[::-1][:11], v[:, ::-1][:, :11]
    want = (whole - whole.mean(0)) @ v / np.sqrt(e)
    assert len(got) == 11 * n and set(got["component"]) == set(range(1, 12)) and set(got["n"]) == {n}
    assert np.allclose(got.groupby("component")["explained"].first(), e / e.sum(), rtol=1e-10)
    assert got["identity_error"].max() < 1e-9
    own = got[got["vec_id"].isin(range(500)) & (got["vec_id"] != 7)].sort_values(["vec_id", "component"])
    table = own["whitened"].to_numpy().reshape(-1, 11)
    want = np.delete(want[:500], 7, 0)
    assert np.allclose(np.abs(table), np.abs(want), atol=1e-7)
    exact = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, whole.sum(0))) for i, row in enumerate(whole[:500])}
    assert {int(i): int(d) for i, d in own[["vec_id", "deviation"]].drop_duplicates().itertuples(index=False)} == {i: d for i, d in exact.items() if i != 7}


def test_equal_values_are_found_as_often_as_they_occur():
    rng = np.random.default_rng(4)
    turn = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    for values in ([5, 5, 5, 2, 2, *[.1] * 35], [3, 2, 1, *[0] * 37], [1] * 40, np.geomspace(1, 1e-5, 40)):
        a = (turn * np.asarray(values, float)) @ turn.T
        passes = []

        def multiply(p):
            passes.append(1)
            return np.append(a.T @ (a @ p), (a @ p) @ (a @ p))

        found, vectors = whitening.singular_vectors(multiply, 40, float((a ** 2).sum()), 5)
        assert np.allclose(found, sorted(values)[::-1][:5], atol=1e-9)
        assert np.allclose(vectors @ vectors.T, np.eye(5), atol=1e-9)
        assert np.allclose(np.linalg.norm(vectors @ a.T, axis=1), found, atol=1e-9)
    assert len(passes) < 40  # a falling spectrum needs no full search


def test_vectors_without_variance_give_no_rows(spark):
    for data in ([], [(1, [1.0, 2.0], "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]):
        got = whitening.whiten(spark.createDataFrame(data, VECTORS))
        assert got.count() == 0 and got.columns[:3] == ["vec_id", "component", "n"]
