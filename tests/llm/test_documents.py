"""Copies, near copies, languages, shards and licences on small made-up rows."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import (exact_dedup, language_id, license_scan, near_dedup, sharding,
                        vector_search)
from strata.operators.components import connected_components


@pytest.mark.parametrize("digest_bytes", [1, 16])
def test_exact_copies(odd_docs, digest_bytes):
    """Short digests are ambiguous and have to be widened."""
    found = {r.doc_id: r for r in exact_dedup.find_copies(odd_docs, digest_bytes).collect()}
    assert {i: r.keep_id for i, r in found.items() if not r.kept} == {0: 1, 8: 9}
    assert found[8].group_size == 2 and found[5].group_size == 1
    kept = exact_dedup.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == 9


def test_only_the_copied_text_of_a_repeated_id_goes(spark):
    rows = [(1, "a"), (1, "b"), (2, "a"), (None, "a"), (None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in exact_dedup.drop_copies(docs).collect()} == {(1, "b"), (2, "a"), (None, "c")}


def test_chunks_depend_on_their_text_only():
    import pyarrow as pa
    text = "".join(random.Random(1).choices("abcdefgh \n", k=3_000_000))
    alone, after = (list(exact_dedup.text_chunks(pa.array(t)))[-1] for t in ([text], ["xyz", text]))
    assert [bytes(c) for c in alone] == [bytes(c) for c in after]
    assert b"".join(alone).decode() == text and len(alone) > 100


def test_near_copies_are_grouped_and_others_are_not(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefghijkl", k=6))
    passage = [word() for _ in range(60)]  # shared by many documents
    rows, origin = [], {}
    for group in range(30):
        words = [word() for _ in range(300)] + passage
        for copy in range(1 + group % 4 + 40 * (group == 0)):
            changed = list(words)
            changed[draw.randrange(300)] = word()
            origin[len(rows)] = group
            rows.append((len(rows), " ".join(changed if copy else words)))
    rows += [(len(rows) + k, text) for k, text in enumerate([None, "", "?!", "one two", "One  two."])]
    found = {r.doc_id: r.group_id for r in near_dedup.find_groups(
        spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    first = {group: min(i for i in origin if origin[i] == group) for group in range(30)}
    assert {i: found[i] for i in origin} == {i: first[g] for i, g in origin.items()}
    n = len(origin)
    assert [found[n + k] - n for k in range(5)] == [0, 0, 2, 3, 3]


def test_near_copies_among_documents_that_share_most_words(spark):
    """A passage of 200 words fills the bands with documents that are no copies."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefghijkl", k=6))
    passage, rows = [word() for _ in range(200)], []
    for pair in range(100):
        words = [word() for _ in range(40)]
        changed = list(words)
        for place in (6, 15, 24, 33):
            changed[place] = word()
        rows += [(2 * pair, " ".join(passage + words)), (2 * pair + 1, " ".join(passage + changed))]
    found = near_dedup.find_groups(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    group = {r.doc_id: r.group_id for r in found.collect()}
    assert all(group[i] in (i, i - i % 2) for i in range(200))
    assert sum(group[i] != i for i in range(1, 200, 2)) >= 99  # sampling may miss a pair


def test_edited_copies_that_are_only_like_their_original(spark):
    """Made-up texts: 50 copies, each edited elsewhere, of one original."""
    draw = random.Random(11)
    word = lambda: "".join(draw.choices("abcdefghijkl", k=6))
    original = [word() for _ in range(600)]
    rows = [(25, " ".join(original))]
    for copy in [*range(25), *range(26, 51)]:
        changed = list(original)
        for place in draw.sample(range(0, 600, 6), 10):
            changed[place] = word()
        rows.append((copy, " ".join(changed)))
    found = near_dedup.find_groups(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.group_id for r in found.collect()} == {0}


def test_every_shingle_is_weighed_by_all_its_documents(spark, monkeypatch):
    """Made-up texts of one shingle each, in 16, 4 or 1 of 64 documents, however these are dealt out."""
    monkeypatch.setattr(near_dedup, "SLICE_BYTES", 50)
    monkeypatch.setattr(near_dedup, "PART_BYTES", 300)
    texts = [f"text {name} of five words" for name, copies in zip("abcdefghij", [16] * 3 + [4] * 3 + [1] * 4)
             for _ in range(copies)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    found = {(texts.count(r.text), bytes(r.rarities)) for r in near_dedup._signed(docs).collect()}
    assert found == {(16, bytes([85])), (4, bytes([170])), (1, bytes([255]))}


def test_memory_of_shingles_and_samples():
    """Two workers and their Spark process share an executor's memory."""
    import pyarrow as pa
    words = random.Random(3).choices([f"word{k}" for k in range(5000)], k=800_000)
    texts = pa.array([" ".join(words[k:k + 400]) for k in range(0, len(words), 400)])
    next(near_dedup.shingles_in_slices(texts))  # tables of characters are made once

    def peak(work) -> int:
        tracemalloc.start()
        work()
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most >> 20

    assert peak(lambda: list(near_dedup.shingles_in_slices(texts))) < 60
    assert peak(near_dedup.sampling_ranks.__wrapped__) < 300


def test_near_copies_of_no_rows(spark):
    assert near_dedup.find_groups(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    links = spark.createDataFrame([*chain, *star, (5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(spark, links).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]}


def test_held_out_languages(spark, small_folder):
    docs = spark.read.parquet(f"{small_folder}/documents.parquet")
    learned = language_id.learn_dictionaries(docs.filter(~language_id.held_out()))
    found = language_id.identify(docs.filter(language_id.held_out()), learned)
    assert found.filter("lang = lang_pred").count() >= 0.9 * found.count()


def test_many_labels_and_repeated_ids_are_learned(spark):
    """Made-up labels: more than are learned, and one id that all rows of a language share."""
    rare = spark.range(1100).selectExpr("id as doc_id", "concat('text ', id) as text", "concat('x', id) as lang")
    copies = spark.range(5000).selectExpr("7L as doc_id", "'always the same' as text", "'en' as lang")
    texts = spark.range(5000).selectExpr("null as doc_id", "concat('eins ', id) as text", "'de' as lang")
    learned = language_id.learn_dictionaries(rare.union(copies).union(texts))
    assert len(learned) == language_id.MOST_LANGUAGES and learned["en"] == b"always the same"
    assert 10 < learned["de"].count(b"eins") <= 100


def test_languages_of_odd_rows(spark, odd_docs):
    learned = {"de": b"der die das und nicht ist " * 9, "en": b"the and that same is text " * 9}
    found = {r.doc_id: r for r in language_id.identify(odd_docs, learned).collect()}
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (0, 1, 2))
    assert all(0 <= r.score <= 1 for r in found.values())
    clear = spark.createDataFrame([(1, "and that text is the same and that"),
                                   (2, "das ist nicht die und das ist der")], "doc_id long, text string")
    assert [(r.lang_pred, r.accepted) for r in language_id.identify(clear, learned)
            .orderBy("doc_id").collect()] == [("en", True), ("de", True)]
    assert {r.lang_pred for r in language_id.identify(odd_docs, {}).collect()} == {"und"}


def test_shards_fit_and_are_not_nested(spark, odd_docs):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("ten bytes!").alias("text"))
    docs = docs.union(odd_docs.select("doc_id", "text").filter("length(text) > 1000"))
    shards = sharding.assign_shards(spark, docs, 500).toPandas()
    assert len(shards) == 3002
    sizes = shards.groupby("shard").agg(total=("text_bytes", "sum"), rows=("doc_id", "size"),
                                        stated=("shard_bytes", "first"))
    assert (sizes.total == sizes.stated).all()
    assert ((sizes.total <= 500) | (sizes.rows == 1)).all()
    names = sorted(sizes.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "print()"),
        ("a/b/d/COPYING", "GNU General Public License Version 3, 29 June 2007\nmore"),
        ("a/b/d/e/y.py", None), ("a/z.py", "code\nLicensed under CC BY-NC 4.0.\ncode"),
        ("other/w.py", "a driving licence is not a notice"), ("top.py", ""), (None, "text"),
    ], "path string, text string")
    found = {r.path: (r.license, r.inherited) for r in license_scan.scan_licences(spark, files).collect()}
    assert found == {
        "a/LICENSE": ("MIT", False), "a/b/c/x.py": ("MIT", True), "a/b/d/COPYING": ("GPL-3.0", False),
        "a/b/d/e/y.py": ("GPL-3.0", True), "a/z.py": ("CC-BY-NC-4.0", False),
        "other/w.py": (None, False), "top.py": (None, False), None: (None, False)}


def test_versions_and_variants_of_licences(spark):
    gnu = ("# This program is free software; you can redistribute it and/or modify\n# it under the terms "
           "of the GNU {}General Public License as published by\n# the Free Software Foundation; either "
           "version {} of the License, or\n# (at your option) any later version.\n")
    bsd = ("Copyright (c) 2020, Someone\nAll rights reserved.\n\nRedistribution and use in source and "
           "binary forms, with or without\nmodification, are permitted provided that the following "
           "conditions are met:\n\n1. Redistributions of source code must retain the above notice.\n")
    texts = {
        gnu.format("", 2): "GPL-2.0", gnu.format("", 3): "GPL-3.0", gnu.format("Lesser ", 2.1): "LGPL-2.1",
        gnu.format("Affero ", 3): "AGPL-3.0", bsd: "BSD-2-Clause",
        bsd + "3. Neither the name of the copyright holder nor the names of its\n   contributors may be "
        "used to endorse or promote products derived from\n   this software without specific prior "
        "written permission.\n": "BSD-3-Clause",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0", "Licensed under CC BY-ND 3.0.": "CC-BY-ND-3.0",
        "Creative Commons Attribution 4.0 International": "CC-BY-4.0",
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a "
        "copy of the MPL was not distributed": "MPL-2.0",
        "ISC License\n\nCopyright": "ISC", "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;": "GPL-2.0",
        "# SPDX-License-Identifier: MIT OR Apache-2.0\n": "MIT OR Apache-2.0",
        "Copyright 2020 Someone. All rights reserved.\nLicensed under the Apache License, Version 2.0 "
        "(the \"License\");\nyou may not use this file": "Apache-2.0",
        "Licensed under the Other License, Version 2.0": None, "x\nAll rights reserved.": "Proprietary"}
    files = spark.createDataFrame([(f"{k}/x", text) for k, text in enumerate(texts)],
                                  "path string, text string")
    found = {r.path: r.license for r in license_scan.scan_licences(spark, files).collect()}
    assert found == {f"{k}/x": name for k, name in enumerate(texts.values())}


@pytest.mark.parametrize("text,name", [
    ("This project is licensed under the MIT license - see LICENSE.md for details", "MIT"),
    ("It is licensed under the terms of the Apache 2.0 license", "Apache-2.0"),
    ("Released under GPLv2", "GPL-2.0"), ("See the Eclipse Public License v2.0", "EPL-2.0"),
    ("Use is governed by a BSD-style license that can be found in the LICENSE file.", "BSD"),
    ("Distributed under the Boost Software License, Version 1.0. (See accompanying file)", "BSL-1.0"),
    ("This software is provided 'as-is', without any express or implied\nwarranty. In no event", "Zlib"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"),
    ("To the extent possible under law, Someone has waived all copyright and related or\nneighboring "
     "rights to this work.", "CC0-1.0"),
    ("Er ging mit dem Boot.", None), ("The boost was 2.0 of the general public.", None),
    ("Her driver's license is new.", None), ("word " * 200_000 + "\nMIT License", "MIT")])
def test_common_notices(text, name):
    own = license_scan.own_licence(text)
    assert (own and own[2]) == name


def test_no_files(spark):
    files = spark.createDataFrame([], "path string, text string")
    assert license_scan.scan_licences(spark, files).collect() == []


def test_vector_search_is_exact(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 50)
    draw = np.random.default_rng(2)
    vectors = [draw.normal(size=16).round(3).tolist() for _ in range(300)]
    vectors[7] = vectors[40] = vectors[60]
    odd = [None, [], [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    rows = vector_search.quantised(table)
    found = vector_search.top_k(rows, rows.filter("vec_id % 20 = 0"), 5).collect()
    whole = np.floor(64 * np.array(vectors)).astype(int)
    expected = []
    for query in range(0, 300, 20):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        expected += [(query, k + 1, i, scores[i]) for k, i in enumerate(best)]
    assert sorted(tuple(r) for r in found) == expected
