"""Trained operators: accuracy on rows kept from training, and odd texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ferry.llm import language_id, licenses, mixing, toxicity

SCHEMA = "doc_id long, text string, lang string, toxic int, domain string, score string"
SENTENCES = {
    "en": "the house stands near the river and there is a small garden behind it where children play after school every day",
    "es": "la casa está cerca del río y hay un pequeño jardín detrás donde los niños juegan después de la escuela todos los días",
    "ru": "дом стоит у реки и за ним есть маленький сад где дети играют после школы каждый день когда светит солнце",
}
ODD = [None, "", " \n ", "12345 !!", "a", "x" * 300_000, "😀", "日本語"]


def corpus(seed, n):
    """Made-up sentences; the insults mark what the test calls toxic."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        lang = rng.choice(list(SENTENCES))
        words = rng.choices(SENTENCES[lang].split(), k=rng.randint(20, 80))
        toxic = int(rng.random() < 0.25)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["stupid", "idiots", "scum"]))
        out.append((i, " ".join(words), lang, toxic, "bad" if toxic else "good", "clash"))
    return out


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(corpus(1, 400), SCHEMA)


@pytest.fixture(scope="module")
def test_rows(spark):
    data = corpus(2, 200) + [(1000 + i, t, None, None, None, None) for i, t in enumerate(ODD)]
    return spark.createDataFrame(data + data[-2:], SCHEMA)


def test_languages(train, test_rows):
    got = language_id.identify(test_rows, language_id.fit(train)).join(test_rows.select("doc_id", "lang"), "doc_id").collect()
    assert all(r.lang_pred == r.lang for r in got if r.doc_id < 1000)
    odd = {r.doc_id - 1000: r for r in got if r.doc_id >= 1000}
    assert [odd[i].lang_pred == "und" for i in range(8)] == [True] * 4 + [False, False, True, False]
    assert all(0 <= r.score <= 1 for r in got)


def test_mixed_text_has_a_span_per_language(spark, train):
    model = language_id.fit(train)
    text = f"{SENTENCES['en']} {SENTENCES['ru']} {SENTENCES['es']}"
    lang, _, spans = language_id.label(text, model, language_id.SWITCH_PENALTY)
    assert [s["lang"] for s in spans] == ["en", "ru", "es"]
    assert sum(s["words"] for s in spans) == len(text.split())
    assert lang in SENTENCES


def test_paths_are_as_good_as_plain_search():
    rng = np.random.default_rng(7)
    cases = [np.array([[0, -2, -9]] * 5 + [[-9, -2, 0]] * 5, float)]
    cases += [rng.normal(0, 6, (rng.integers(1, 12), 3)) for _ in range(1500)]

    def value(scores, path):
        return scores[np.arange(len(path)), path].sum() - 12 * np.count_nonzero(np.diff(path))

    for scores in cases:
        best = scores[0]
        for row in scores[1:]:
            best = np.maximum(best, best.max() - 12) + row
        assert np.isclose(value(scores, language_id.best_path(scores, 12)), best.max())


def test_only_texts_without_letters_are_rejected(train, test_rows):
    kept = language_id.keep_identified(test_rows, language_id.fit(train))
    assert kept.schema == test_rows.schema
    assert kept.where("doc_id >= 1000").select("doc_id").distinct().count() == 3
    assert kept.where("doc_id < 1000").count() == 200


def test_texts_are_kept_when_no_language_is_known(train, test_rows):
    kept = language_id.keep_identified(test_rows, language_id.fit(train.withColumn("lang", F.lit(None).cast("string"))))
    assert kept.where("doc_id >= 1000").select("doc_id").distinct().count() == 3
    assert kept.where("doc_id < 1000").count() == 200


def test_toxic_texts_are_found(train, test_rows):
    got = toxicity.score_toxicity(test_rows, toxicity.fit(train)).join(test_rows.select("doc_id", "toxic"), "doc_id").collect()
    known = [r for r in got if r.toxic is not None]
    assert sum((r.score >= toxicity.DECISION) == r.toxic for r in known) >= 0.97 * len(known)
    assert all(r.score is not None and 0 <= r.score <= 1 for r in got)


def test_toxicity_without_examples(spark, train, test_rows):
    assert toxicity.fit(train.where("toxic = 0")) is None
    assert {r.score for r in toxicity.score_toxicity(test_rows, None).collect()} == {0.0}


def test_licence_notices(spark, train):
    data = [
        (1, "Some words here.\nReleased under the MIT License.\nMore words.", None, None, None, None),
        (2, f"{SENTENCES['en']} Licensed under the Apache License, Version 2.0. {SENTENCES['en']}", None, None, None, None),
        (3, "This work is licensed under the GNU General Public License, version 3.", None, None, None, None),
        (4, "She renewed her driving license in the public office. The library is free.", None, None, None, None),
        *[(10 + i, t, None, None, None, None) for i, t in enumerate(ODD)],
    ]
    got = licenses.find_licenses(spark.createDataFrame(data, SCHEMA), licenses.fit(train)).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in got) == [(1, 1, "MIT"), (2, 0, "Apache-2.0"), (3, 0, "GPL-3.0")]


def test_wrapped_licence_headers(train):
    terms = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU"
    later = "of the License, or\n(at your option) any later version."
    headers = {
        "GPL-3.0": f"{terms} General Public License as published by\nthe Free Software Foundation, either version 3 {later}",
        "GPL-2.0": f"{terms} General Public License as published by\nthe Free Software Foundation; either version 2 {later}",
        "AGPL-3.0": f"{terms} Affero General Public License as published\nby the Free Software Foundation, either version 3 {later}",
        "BSD": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
    }
    model = licenses.fit(train)
    for family, header in headers.items():
        for before in range(0, 20, 3):
            lines = [" ".join(SENTENCES["en"].split()[:before]), *header.split("\n")]
            got = list(licenses.notices("\n".join(f" * {x}" for x in lines), model))
            assert [(at, f) for at, f, *_ in got] == [(1 if family == "BSD" else 2, family)]


def test_everyday_licence_notices(train):
    model = licenses.fit(train)
    expected = {
        "Licensed under the MIT license.": "MIT", "Distributed under the MIT License.": "MIT", "MIT License": "MIT", "The MIT License": "MIT",
        "Copyright (c) 2020 Example Inc. All rights reserved.": "proprietary", "SPDX-License-Identifier: LGPL-3.0": "LGPL",
        "SPDX-License-Identifier: BSD-2-Clause": "BSD", "SPDX-License-Identifier: ISC": "ISC", "Licensed under the GPL v2.": "GPL-2.0",
        "Licensed under the GPL v3.": "GPL-3.0", "This tool is licensed under the Apache 2.0 license": "Apache-2.0",
        "Apache License": "Apache-2.0", "Released under the ISC license": "ISC", "Available under the BSD 3-Clause License.": "BSD",
    }
    for notice, family in expected.items():
        for text in (notice, f"{SENTENCES['en']}\n\n{notice}\n\n{SENTENCES['en']}"):
            assert {f for _, f, *_ in licenses.notices(text, model)} == {family}, notice
    for text in ("The teacher explained how the MIT license came about.", "A license to drive was released under pressure.",
                 "All rights and duties are listed below.", "He studied at MIT and got his license."):
        assert not list(licenses.notices(text, model)), text


def test_neighbouring_lines_keep_their_own_notices(train):
    text = "Released under the MIT License.\nReleased under the MIT License.\nLicensed under the Apache License, Version 2.0."
    got = licenses.notices(text, licenses.fit(train))
    assert sorted((at, f) for at, f, *_ in got) == [(0, "MIT"), (1, "MIT"), (2, "Apache-2.0")]


def test_domain_totals_meet_their_targets(train, test_rows):
    model = mixing.fit_domains(train)
    rates = mixing.document_rates(test_rows, model, {"good": 0.9, "bad": 0.1}).collect()
    total = {d: sum(r.tokens * r.rate * r.posterior[k] for r in rates) for k, d in enumerate(model.domains)}
    assert total["bad"] / sum(total.values()) == pytest.approx(0.1, abs=0.005)
    assert all(r.rate >= 0 and r.copies in (int(r.rate), int(r.rate) + 1) for r in rates)
    mixed = mixing.mix(test_rows, model, {"good": 0.9, "bad": 0.1})
    assert mixed.schema == test_rows.schema
    assert mixed.count() == sum(r.copies for r in rates)


def test_scarce_domains_do_not_shrink_the_mix(spark, train):
    data = [r for r in corpus(3, 1200) if not r[3]][:800] + [r for r in corpus(4, 50) if r[3]][:2]
    model = mixing.fit_domains(train)
    rates = mixing.document_rates(spark.createDataFrame(data, SCHEMA), model, {"good": 0.7, "bad": 0.3}).collect()
    assert {r.copies for r in rates} == {1}


def test_shares_of_smaller_domains_are_upper_limits():
    wanted = np.array([0.92, 0.05, 0.03])
    assert mixing.domain_goals(np.array([95.0, 4, 1]), wanted).tolist() == [95, 4, 1]
    assert mixing.domain_goals(np.array([92.0, 50, 30]), wanted) == pytest.approx([92, 5, 3])
    goal = mixing.domain_goals(np.array([97.0, 0, 30]), wanted)
    assert goal == pytest.approx([97, 0, 3])
    assert mixing.domain_goals(np.array([90.0, 10]), np.array([0.5, 0.5])).tolist() == [90, 10]


def test_empty_tables(spark, train):
    none = train.limit(0)
    assert language_id.identify(none, language_id.fit(train)).count() == 0
    assert language_id.identify(train, language_id.fit(none)).where("lang_pred <> 'und'").count() == 0
    assert toxicity.fit(none) is None
    assert licenses.find_licenses(none, licenses.fit(none)).count() == 0
    assert mixing.document_rates(none, mixing.fit_domains(train), {"good": 1.0}).count() == 0
    assert mixing.mix(train, mixing.fit_domains(none), {"good": 1.0}).count() == 400
