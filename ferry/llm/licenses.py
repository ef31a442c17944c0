"""Licence notices in text: a trained classifier, confirmed by templates.

A logistic regression over hashed word n-grams names the licence family of each stretch
of a paragraph, or none.  Its confidence is calibrated on examples kept from training.  A
prediction counts only if the words of one of the family's templates stand there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from ferry.llm.batches import text_slices, word_hashes
from ferry.llm.language_id import learning_sample

#: How notices begin that name a licence.
GRANTS = ["Licensed under", "Released under", "Distributed under", "Available under", "This work is licensed under",
          "This project is licensed under", "Dual licensed under"]
#: Names of each licence in notices and headings.
NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 license", "the Apache License"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU General Public License v3.0", "the GNU GPL v3", "the GPL v3", "the GPLv3"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU General Public License v2.0", "the GNU GPL v2", "the GPL v2", "the GPLv2"],
    "LGPL": ["the GNU Lesser General Public License", "the GNU LGPL", "the LGPL"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the GNU Affero General Public License", "the GNU AGPL", "the AGPL"],
    "BSD": ["the BSD License", "the 3-clause BSD license", "the BSD 3-Clause License", "the 2-clause BSD license", "the BSD 2-Clause License",
            "a BSD-style license"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License", "the MPL 2.0"],
    "EPL": ["the Eclipse Public License, version 2.0", "the Eclipse Public License"],
    "CC-BY": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
}
#: Identifiers of each licence after "SPDX-License-Identifier:".
IDENTIFIERS = {
    "MIT": ["MIT"], "Apache-2.0": ["Apache-2.0"], "GPL-3.0": ["GPL-3.0"], "GPL-2.0": ["GPL-2.0"], "LGPL": ["LGPL-2.1", "LGPL-3.0"],
    "AGPL-3.0": ["AGPL-3.0"], "BSD": ["BSD-3-Clause", "BSD-2-Clause"], "ISC": ["ISC"], "MPL-2.0": ["MPL-2.0"], "EPL": ["EPL-2.0"],
    "CC-BY": ["CC-BY-4.0"], "CC-BY-SA": ["CC-BY-SA-4.0"], "CC-BY-NC": ["CC-BY-NC-4.0"], "CC0": ["CC0-1.0"],
}
#: Sentences that stand in licence texts and headers.
WORDINGS = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "Apache-2.0": ["you may not use this file except in compliance with the License. You may obtain a copy of the License"],
    "GPL-3.0": ["under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3"],
    "GPL-2.0": ["under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2"],
    "LGPL": ["under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "AGPL-3.0": ["under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC0": ["Dedicated to the public domain under CC0 1.0.", "CC0 1.0 Universal Public Domain Dedication"],
    "proprietary": ["All rights reserved.", "This software is proprietary and confidential."],
}
FAMILIES = list(dict.fromkeys([*NAMES, *IDENTIFIERS, *WORDINGS]))


def notices_of(family: str) -> list[str]:
    """Templates of a family's notices: whole wordings, identifiers, and each name after each grant."""
    return [*WORDINGS.get(family, []), *(f"SPDX-License-Identifier: {i}" for i in IDENTIFIERS.get(family, [])),
            *(f"{grant} {name}" for name in NAMES.get(family, []) for grant in GRANTS)]


def headings_of(family: str) -> list[str]:
    """Names that are a notice if they stand alone on a line, with and without their article."""
    names = NAMES.get(family, [])
    return [*names, *(name.split(" ", 1)[1] for name in names if name.startswith(("the ", "a ")))]


#: Sentences that use the words of licences without granting any; made up for training.
ORDINARY = [
    "He renewed his driving license at the office in version two of the form.", "The public library is free and open to any person.",
    "The general public was not permitted to use the software room.", "The license plate of the car was recorded under the bridge.",
    "She released the work to the public under some pressure.", "All rights and duties of the tenant are listed in the contract.",
    "A copy of the report is free of charge.", "The foundation published the terms of the award.",
    "The Apache helicopter landed at noon.", "MIT is a university in Massachusetts.",
    "We compared the MIT license with the GPL in a report.", "The driver was licensed under the old rules of the state.",
]
UNKNOWN = "unknown"
SLOT_BITS = 18
#: Words in a scored stretch; neighbouring stretches of a long line overlap by half, those of wrapped lines by more.
STRETCH = 24
#: Altered copies of a family's notices in training, about, and the fewest of each.
FAMILY_EXAMPLES, LEAST_EXAMPLES = 160, 10
#: Documents of the corpus that teach the classifier ordinary text, about.
TRAINING_DOCS = 2_000
LEAST_PROBABILITY = 0.5
#: Share of a template's neighbouring word pairs that must stand in the stretch.
LEAST_SIMILARITY = 0.8


@dataclass
class LicenseModel:
    families: list[str]  # the last is UNKNOWN
    weights: np.ndarray  # [1 << SLOT_BITS, families]
    bias: np.ndarray
    temperature: float
    templates: list[tuple[str, frozenset[int], bool]]  # family, word pairs, and whether they must stand alone


def _grams(words: np.ndarray) -> list[np.ndarray]:
    """Slots of the one-, two- and three-word n-grams that start at each word."""
    w = words.astype(np.uint32)
    two = (w[:-1] * np.uint32(0x9E3779B1)) ^ w[1:]
    three = (two[:-1] * np.uint32(0x85EBCA77)) ^ w[2:]
    return [((x * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - SLOT_BITS)).astype(np.int64) for x in (w, two, three)]


def _pair_codes(words: np.ndarray) -> list[int]:
    return ((words[:-1].astype(np.int64) << 32) | words[1:].astype(np.int64)).tolist()


def _pairs(words: np.ndarray) -> frozenset[int]:
    return frozenset(_pair_codes(words))


def _examples(ordinary: list[np.ndarray], rng: np.random.Generator) -> tuple[list[np.ndarray], np.ndarray]:
    """Altered notices of each family amid ordinary words, and ordinary stretches."""
    filler = np.concatenate([*ordinary, *(word_hashes(s) for s in ORDINARY)])
    docs, y, known = [], [], []
    for k, family in enumerate(FAMILIES):
        notices = notices_of(family)
        for notice in notices:
            words = word_hashes(notice)
            known.append(_pairs(words))
            for n in range(max(LEAST_EXAMPLES, FAMILY_EXAMPLES // len(notices))):
                kept = words[rng.random(len(words)) > 0.08 * (n > 4)]
                edge = [rng.choice(filler, rng.integers(0, 9)) for _ in range(2)] if n % 2 else [filler[:0]] * 2
                docs.append(np.concatenate((edge[0], kept, edge[1])).astype(np.uint32))
                y.append(k)
        headings = [word_hashes(h) for h in headings_of(family) for _ in range(LEAST_EXAMPLES)]
        docs += headings
        y += [k] * len(headings)
    telling = frozenset().union(*known)
    for words in [*ordinary, *[word_hashes(s) for s in ORDINARY for _ in range(10)]]:
        for at in range(0, max(1, len(words) - STRETCH // 2), max(STRETCH, len(words) // 4)):
            part = words[at:at + STRETCH]
            there = telling.intersection(_pair_codes(part))
            if len(part) and not (there and any(len(p & there) >= LEAST_SIMILARITY * len(p) for p in known)):
                docs.append(part)
                y.append(len(FAMILIES))
    return docs, np.array(y)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(docs: DataFrame, max_docs: int = TRAINING_DOCS, epochs: int = 6, seed: int = 0) -> LicenseModel:
    """Train on the templates and on a sample of ordinary text from ``docs`` (``doc_id, text``)."""
    rng = np.random.default_rng(seed)
    sample = learning_sample(docs.select("doc_id", "text"), max_docs).where("text IS NOT NULL").toArrow().sort_by("doc_id")
    texts, y = _examples([word_hashes(t) for t in sample.column("text").to_pylist()], rng)
    families = [*FAMILIES, UNKNOWN]
    weights, bias = np.zeros((1 << SLOT_BITS, len(families))), np.zeros(len(families))
    squares, bias_squares = np.full_like(weights, 1e-3), np.full_like(bias, 1.0)
    slots = [np.concatenate(_grams(t)) for t in texts]
    order = rng.permutation(len(texts))
    kept, learn = order[: len(order) // 5], order[len(order) // 5:]
    for _ in range(epochs):
        for n in rng.permutation(learn):
            grad = _softmax(weights[slots[n]].sum(0) + bias)
            grad[y[n]] -= 1
            own = np.unique(slots[n])
            squares[own] += grad * grad
            weights[own] -= 0.1 * grad / np.sqrt(squares[own])
            bias_squares += grad * grad
            bias -= 0.1 * grad / np.sqrt(bias_squares)
    raw = np.array([weights[slots[n]].sum(0) + bias for n in kept])
    loss = {t: -np.log(_softmax(raw / t)[np.arange(len(kept)), y[kept]] + 1e-12).mean() for t in (0.5, 0.7, 1, 1.5, 2, 3, 5, 8)}
    templates = [(f, pairs, alone) for f in FAMILIES for alone, texts in ((False, notices_of(f)), (True, headings_of(f)))
                 for t in texts if (pairs := _pairs(word_hashes(t)))]
    return LicenseModel(families, weights.astype(np.float32), bias, min(loss, key=loss.get), templates)


def _stretches(begin: np.ndarray, end: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the stretches of each segment of words; empty segments have none."""
    size = end - begin
    count = np.maximum(1, -(-(size - STRETCH + step) // step)) * (size > 0)
    own = np.repeat(np.arange(len(size)), count)
    start = begin[own] + (np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)) * step
    return start, np.minimum(start + STRETCH, end[own])


def _place(pairs: list[int], template: frozenset[int]) -> tuple[int, int]:
    """First and last word of the part of a stretch that has most of the template's word pairs."""
    hits = np.array([k for k, p in enumerate(pairs) if p in template])
    ends = np.searchsorted(hits, hits + len(template))
    best = int((ends - np.arange(len(hits))).argmax())
    return int(hits[best]), int(hits[ends[best] - 1]) + 1


def notices(text: str | None, model: LicenseModel) -> Iterator[tuple[int, str, float, float]]:
    """Line number, family, probability and template similarity of each notice, one per line and family.

    Stretches are cut from single lines and, for wrapped notices, from paragraphs: neighbouring lines with words.
    If families claim the same words, the one with the more similar template has them.  A wrapped notice that
    follows a line with a notice of its family belongs to that.
    """
    lines = (text or "").split("\n")
    words = [word_hashes(line) for line in lines]
    counts = np.array([len(w) for w in words])
    if not counts.sum():
        return
    flat, ends = np.concatenate(words), np.cumsum(counts)
    line = np.repeat(np.arange(len(lines)), counts)
    start, end = _stretches(ends - counts, ends, STRETCH // 2)
    edges = np.diff(np.concatenate(([0], counts > 0, [0])).astype(np.int8))
    more, more_end = _stretches((ends - counts)[edges[:-1] == 1], ends[edges[1:] == -1], STRETCH // 6)
    wrapped = line[more] < line[more_end - 1]
    start, end = np.concatenate((start, more[wrapped])), np.concatenate((end, more_end[wrapped]))
    total = np.tile(model.bias, (len(start), 1))
    for size, slots in enumerate(_grams(flat)):
        if len(slots):
            sums = np.concatenate((np.zeros((1, len(model.families))), np.cumsum(model.weights[slots], axis=0, dtype=np.float64)))
            total += sums[np.minimum(np.maximum(start, end - size), len(slots))] - sums[np.minimum(start, len(slots))]
    chance = _softmax(total / model.temperature)
    best = chance.argmax(1)
    claims = []
    for n in np.flatnonzero((best < len(model.families) - 1) & (chance.max(1) >= LEAST_PROBABILITY)):
        family, there = model.families[best[n]], _pair_codes(flat[start[n]:end[n]])
        close, template = max(((len(p.intersection(there)) / (max(len(p), len(there)) if alone else len(p)), p)
                               for f, p, alone in model.templates if f == family), key=lambda x: x[0])
        if close >= LEAST_SIMILARITY:
            a, b = _place(there, template)
            claims.append((close, float(chance[n, best[n]]), int(start[n]) + a, int(start[n]) + b, int(best[n])))
    owner, kept = np.full(len(flat), -1), []
    for close, p, a, b, k in sorted(claims, reverse=True):
        if 2 * ((owner[a:b + 1] >= 0) & (owner[a:b + 1] != k)).sum() <= b + 1 - a:
            owner[a:b + 1] = k
            kept.append((line[a] < line[b], a, int(line[a]), int(line[b]), model.families[k], p, close))
    found: dict[tuple[int, str], tuple[float, float]] = {}
    first: dict[tuple[int, str], int] = {}  # where the notice that covers a line begins
    for wraps, _, top, last, family, p, close in sorted(kept):
        at = next((first[k, family] for k in range(top - wraps, last + 1) if (k, family) in first), top)
        for k in range(top, last + 1):
            first.setdefault((k, family), at)
        found[at, family] = max(found.get((at, family), (0.0, 0.0)), (p, close))
    for (at, family), (p, close) in found.items():
        yield at, family, p, close


def _scan(batches: Iterator[pa.RecordBatch], shared: Broadcast[LicenseModel]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        rows = [(i, *x) for i, t in enumerate(part.column("text").to_pylist()) for x in notices(t, shared.value)]
        if rows:
            at, line, family, p, close = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(at)), pa.array(line, pa.int32()), pa.array(family), pa.array(p), pa.array(close)],
                ["doc_id", "paragraph", "family", "probability", "similarity"])


def find_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """One row per notice: ``doc_id, paragraph`` (number from 0 of the line on which it begins), ``family, probability, similarity``.

    Texts without a notice, null and empty ones included, have no rows.  Repeated rows are reported
    as often as they occur.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(
        partial(_scan, shared=shared), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, paragraph int, "
        "family string, probability double, similarity double")
