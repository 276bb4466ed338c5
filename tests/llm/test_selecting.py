"""Quality selection, languages, licences, mixing and sharding."""

import collections
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm import importance, language, licenses, mixing, sharding
from meterflow.llm.selection import kth_largest
from tests.llm.rows import DOCUMENTS, ODD_TEXTS, PROSE, documents


@pytest.mark.parametrize("values", [[3.0], [1.0, 1.0, 1.0], [random.Random(1).gauss(0, 100) for _ in range(500)] + [5.0] * 50 + [1e300, -1e300]])
def test_kth_largest(spark, values):
    frame = spark.createDataFrame([(v,) for v in [*values, None]], "x double")
    for k in {1, (len(values) + 1) // 2, len(values)}:
        assert kth_largest(frame, "x", k) == sorted(values)[-k]
    assert kth_largest(frame, "x", len(values) + 1) is None


def invented_words(rng, endings, n):
    return " ".join(rng.choice("bdfgklmprst") + rng.choice(endings) for _ in range(n))


def test_resampling_keeps_good_text(spark):
    rng = random.Random(2)
    good = [invented_words(rng, ["ane", "ore", "ithe", "und"], rng.randint(3, 200)) for _ in range(300)]
    junk = [" | ".join(invented_words(rng, ["ane", "ore"], 1) for _ in range(60)) for _ in range(50)] + ["same " * 90] * 10
    docs = documents(spark, good + junk + [None, "", " "])
    labels = spark.createDataFrame([(i,) for i in range(0, 300, 2)] + [(None,)], "doc_id long")
    kept = importance.resample(docs, labels)
    assert {r.doc_id for r in kept.collect()} == set(range(300))
    assert set(docs.columns) <= set(kept.columns)
    assert importance.resample(docs, labels, keep=40).count() == 40


def test_resampling_draws_by_weight(spark):
    keys = spark.range(20_000).select(importance.gumbel(1, "id").alias("g")).toPandas()["g"]
    assert abs(keys.mean() - 0.5772) < 0.03 and abs(keys.var() - math.pi**2 / 6) < 0.06


def test_resampling_without_labels_or_rows(spark):
    none = spark.createDataFrame([], "doc_id long")
    assert importance.resample(documents(spark, ODD_TEXTS), none).count() == sum(bool((t or "").strip(" \n\t")) for t in ODD_TEXTS)
    assert importance.resample(spark.createDataFrame([], DOCUMENTS), none).count() == 0


def test_languages_held_out(spark):
    rng = random.Random(3)
    kinds = {"xa": ["ane", "ore", "ithe"], "xb": ["ción", "ado", "iga"], "xc": ["eaux", "ière", "ou"]}
    rows = [(invented_words(rng, ends, 80), lang) for lang, ends in kinds.items() for _ in range(30)]
    learned = spark.createDataFrame([r for i, r in enumerate(rows) if i % 3] + [(None, "xa"), ("", "xb"), ("abc", None)], "text string, lang string")
    asked = spark.createDataFrame([r for i, r in enumerate(rows) if i % 3 == 0], "text string, lang string")
    model = language.fit(learned)
    assert set(model.dictionaries) == set(kinds)
    got = asked.select("lang", model.predict(F.col("text")).alias("p")).collect()
    assert np.mean([r.lang == r.p["lang"] for r in got]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 + 3 ½",)], "text string").select(model.predict(F.col("text")).alias("p")).collect()
    assert [tuple(r.p) for r in odd] == [("und", 0.0, True)] * 3
    assert language.fit(learned.limit(0)).dictionaries == {}


def test_every_language_is_learned(spark, monkeypatch):
    rows = spark.range(250).selectExpr("concat('text ', id) as text", "concat('x', id) as lang")
    assert len(language.fit(rows, max_docs=1).dictionaries) == 250
    monkeypatch.setattr(language, "MAX_LANGUAGES", 249)
    with pytest.raises(ValueError, match="249 languages"):
        language.fit(rows, max_docs=1)


def test_repeated_texts_teach_once(spark):
    rows = spark.range(500).selectExpr("if(id % 2 = 0, 'Boats at noon', 'Lamps at dusk') as text", "'en' as lang")
    assert sorted(language.fit(rows).dictionaries["en"].split(b"\n")) == [b"boats at noon", b"lamps at dusk"]


def test_licences(spark):
    mit = " ".join(licenses.SENTENCES[k] for k in ("mit-grant", "mit-notice", "mit-no-warranty"))
    wrapped = "\n".join(mit[i : i + 60] for i in range(0, len(mit), 60))
    cut = mit.replace(" of this software", "\nof this software").replace("shall be included", "shall\nbe included")
    bsd = "{bsd-terms}\n 1. {bsd-source}\n 2. {bsd-binary}\n".format(**licenses.SENTENCES)
    texts = {
        f"{PROSE} ***\nReleased under the MIT License.": ["MIT"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        cut: ["MIT"],
        bsd: ["BSD-2-Clause"],
        bsd + licenses.SENTENCES["bsd-name"]: ["BSD-3-Clause"],
        licenses.SENTENCES["mit-notice"]: [],
        "Licensed under the Apache License, Version 2.0. " + licenses.SENTENCES["apache-compliance"]: ["Apache-2.0"],
        "We talked about the MIT license. All rights reserved.": ["All-Rights-Reserved"],
        "He was released under the bridge.": [],
    }
    assert "\n" in wrapped
    docs = documents(spark, [*texts, *ODD_TEXTS])
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(docs).collect()}
    assert got == dict(enumerate([*texts.values(), *([] for _ in ODD_TEXTS)]))


APACHE_HEADER = """Copyright 2020 The Authors

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""
GPL_HEADER = """Copyright (C) 2020  The Authors

This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
"""
LGPL_HEADER = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.
"""


def commented(text, sign):
    return "\n".join(f"{sign} {line}".rstrip() for line in text.splitlines())


def test_published_licence_notices(spark):
    bsd = "Copyright (c) 2020, Us\n\n{bsd-terms}\n\n1. {bsd-source}\n\n2. {bsd-binary}\n\n3. {bsd-name}".format(**licenses.SENTENCES)
    texts = {
        APACHE_HEADER: ["Apache-2.0"],
        commented(APACHE_HEADER, " *"): ["Apache-2.0"],
        GPL_HEADER: ["GPL-3.0-or-later"],
        commented(GPL_HEADER, "#"): ["GPL-3.0-or-later"],
        commented(GPL_HEADER, ";;"): ["GPL-3.0-or-later"],
        LGPL_HEADER: ["LGPL-2.1-or-later"],
        "MIT License\n\nCopyright (c) 2020 Us\n\n{mit-grant}\n\n{mit-notice}\n\n{mit-no-warranty}".format(**licenses.SENTENCES): ["MIT"],
        bsd.replace("the copyright holder nor", "Harbour Works nor"): ["BSD-3-Clause"],
        "Licensed under the Apache License 2.0": ["Apache-2.0"],
        "Licensed under the Apache License, v. 2.0.": ["Apache-2.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"],
        "Released under the MIT licence, see LICENSE for details.": ["MIT"],
        "Released under the MIT.": ["MIT"],
        "Released under the GNU GPL, version 2\nor later.": ["GPL-2.0-or-later"],
        "This code is distributed under the GPLv3+.": ["GPL-3.0-or-later"],
        "Licensed under the LGPL v2.1": ["LGPL-2.1"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "// SPDX-License-Identifier: Apache-2.0\nint x;": ["Apache-2.0"],
        "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR mit */": ["GPL-2.0-only", "MIT"],
        licenses.SENTENCES["apache-compliance"]: [],
        "Released under the Apache spell 2.0.": [],
    }
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(documents(spark, list(texts))).collect()}
    assert got == dict(enumerate(texts.values()))


def test_known_sentences_have_an_anchor():
    import re

    assert all(re.search(licenses.ANCHORS, s) for s in licenses.SENTENCES.values())


def test_mixing_reaches_its_weights(spark):
    docs = spark.range(30_000).selectExpr("id as doc_id", "if(id % 10 = 0, 'small', 'large') as source", "1 as __steps")
    got = mixing.mix_sources(docs, {"small": 3.0, "large": 1.0})
    assert got.columns == docs.columns
    counts = {r.source: r["count"] for r in got.groupBy("source").count().collect()}
    assert abs(counts["small"] / 22_500 - 1) < 0.03 and abs(counts["large"] / 7_500 - 1) < 0.05
    copies = collections.Counter(r["count"] for r in got.where("source = 'large'").groupBy("doc_id").count().collect())
    rate = 7_500 / 27_000
    for n in (1, 2):
        assert abs(copies[n] / 27_000 - math.exp(-rate) * rate**n / math.factorial(n)) < 0.01
    assert sorted(got.collect()) == sorted(mixing.mix_sources(docs.repartition(7), {"small": 3.0, "large": 1.0}).collect())


def test_mixing_repeats_small_sources_as_often_as_needed(spark):
    docs = spark.range(40_000).selectExpr("id as doc_id", "if(id < 200, 'small', 'large') as source")
    even = {"small": 1.0, "large": 1.0}
    got = mixing.mix_sources(docs, even)
    copies = [r["count"] for r in got.where("source = 'small'").groupBy("doc_id").count().collect()]
    assert len(copies) == 200
    assert abs(sum(copies) / 20_000 - 1) < 0.03 and 0.6 < np.var(copies) / 100 < 1.5
    limited = mixing.mix_sources(docs, even, max_rate=5.0).where("source = 'small'").count()
    assert abs(limited / 1_000 - 1) < 0.15


def test_mixing_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS)
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.mix_sources(docs, {"elsewhere": 1.0}).count() == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("units", [1000, 3])
def test_shards_are_even_and_keep_groups(spark, units):
    rng = random.Random(6)
    rows = [(i, rng.randint(8, 900), f"g{i % 700}" if i % 40 else None) for i in range(2000)]
    got = sharding.deal_to_shards(spark.createDataFrame(rows, "doc_id long, size long, group string"), 5, units).collect()
    assert len(got) == len(rows)
    shards, loads, slots = collections.defaultdict(set), collections.Counter(), collections.defaultdict(list)
    for r in got:
        shards[r.group].add(r.shard)
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(loads.values()) - min(loads.values()) < (0.01 if units == 1000 else 0.4) * sum(loads.values()) / 5


def test_longest_first():
    assert sharding.longest_first({1: 5, 2: 4, 3: 3, 4: 3, 5: 3}, 2) == {1: 0, 2: 1, 3: 1, 4: 0, 5: 1}
    assert sharding.longest_first({}, 3) == {}
