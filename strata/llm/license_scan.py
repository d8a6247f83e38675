"""Licences of files: notices found by TF-IDF cosine, and inheritance by directory.

Every run of words that licence notices use is compared with notices of each
licence. Terms weigh by how few licences use them, so names, versions and
variants decide. A file without a notice of its own takes the
licence of the nearest licence file in its directory or one above it.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_work_dir, ship_package

#: Licences by identifier: what they are called.
NAMES = {
    "MIT": ["MIT"], "ISC": ["ISC"], "Zlib": ["zlib", "zlib/libpng"],
    "BSL-1.0": ["Boost Software", "Boost Software License Version 1.0"],
    "Unlicense": ["Unlicense"], "WTFPL": ["WTFPL"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal Public Domain Dedication"],
    "BSD": ["BSD", "BSD-style"],
} | {
    f"BSD-{k}-Clause": [f"BSD {k}-Clause", f"{k}-Clause BSD", f"{word} BSD"]
    for k, word in [(2, "Simplified"), (3, "New"), (4, "Original")]
} | {
    f"{short}{'-' * bool(version)}{version}": [f"{name} {version}" for name in names]
    for short, names, versions in [
        ("Apache", ["Apache", "Apache Software License Version"], ["", "1.0", "1.1", "2.0"]),
        ("MPL", ["MPL", "Mozilla Public License Version"], ["", "1.0", "1.1", "2.0"]),
        ("EPL", ["EPL", "Eclipse Public License Version"], ["", "1.0", "2.0"]),
        ("GPL", ["GPL", "GNU GPL", "GNU General Public License Version"], ["", "1.0", "2.0", "3.0"]),
        ("LGPL", ["LGPL", "GNU LGPL", "GNU Lesser General Public License Version"],
         ["", "2.0", "2.1", "3.0"]),
        ("AGPL", ["AGPL", "GNU AGPL", "GNU Affero General Public License Version"], ["", "1.0", "3.0"]),
    ] for version in versions
} | {
    f"CC-BY{short}{'-' * bool(version)}{version}": [
        f"CC BY{short} {version}", f"Creative Commons Attribution{words} {version}",
        f"Creative Commons Attribution{words} {version} International"]
    for short, words in [("", ""), ("-SA", "-ShareAlike"), ("-ND", "-NoDerivatives"),
                         ("-NC", "-NonCommercial"), ("-NC-SA", "-NonCommercial-ShareAlike"),
                         ("-NC-ND", "-NonCommercial-NoDerivatives")]
    for version in ["", "2.0", "2.5", "3.0", "4.0"]
}
#: How a notice names its licence.
PHRASES = ["{0} License", "Licensed under the {0} License", "Released under the {0}",
           "Licensed under the terms of the {0} License"]
#: A name counts only beside one of these.
CONTEXT = {"commons", "unlicense", "license", "licenses", "licensed", "released", "under"}
_GNU = ("you can redistribute it and/or modify it under the terms of the GNU {0} Public License as published "
        "by the Free Software Foundation; either version {1} of the License, or (at your option) any later "
        "version")
#: Sentences by which a licence is known that doesn't give its name.
SENTENCES = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted"],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty", "Altered source "
             "versions must be plainly marked as such, and must not be misrepresented as being the original "
             "software"],
    "BSL-1.0": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy "
                "of the software and accompanying documentation covered by this license"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or "
                "neighboring rights to this work"],
    "BSD-2-Clause": ["Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met"],
    "BSD-3-Clause": ["Neither the name of the copyright holder nor the names of its contributors may be used "
                     "to endorse or promote products derived from this software without specific prior "
                     "written permission"],
    "BSD-4-Clause": ["All advertising materials mentioning features or use of this software must display the "
                     "following acknowledgement"],
    "Proprietary": ["All rights reserved"],
} | {f"{short}GPL-{version}": [_GNU.format(word, version)]
     for short, word, versions in [("", "General", "123"), ("L", "Lesser General", ("2", "2.1", "3")),
                                   ("A", "Affero General", "13")]
     for version in (v if "." in v else f"{v}.0" for v in versions)}
#: Words without a meaning of their own here.
FUNCTION_WORDS = set("a all an and any are as at be been by can for from has have i in is it its may must no "
                     "not of on or so such that the this to was which will with without you".split())
#: What a licence gives way to, from the weakest: many notices reserve all rights before
#: they grant some, and longer BSD licences begin as the shorter ones do.
WEAKER = ["Proprietary", "BSD", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause"]
#: An identifier line states the licence itself, or several joined by OR, AND or WITH.
IDENTIFIER = re.compile(r"SPDX-License-Identifier:[ \t]*(\(?[A-Za-z][\w.+-]*\)?"
                        r"(?:[ \t]+(?:OR|AND|WITH)[ \t]+\(?[A-Za-z][\w.+-]*\)?)*)")
#: Notices run over several lines, which may begin with the signs of a comment.
LINE_START = re.compile(r"[ \t]*\n[^\w\n(]*")
PARAGRAPH = re.compile(r"\n[^\w\n]*\n|(?<=[.!?:])\s+(?=[A-Z])")
TERM = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)?")
LICENCE_FILE = r"(?i)^(un)?(licen[cs]e|copying|notice)([.-].*)?$"
LEAST_COSINE = 0.7


def terms(text: str) -> list[str]:
    """Words and numbers; GPLv2 is gpl and 2, as is GPL version 2.0 but for the word."""
    text = re.sub(r"v(?:\.\s*)?(?=\d)", " ", text.lower()).replace("licence", "license")
    return [t.removesuffix(".0") for t in TERM.findall(text) if t not in FUNCTION_WORDS]


class Notices:
    """The unit TF-IDF vectors of all notices."""

    def __init__(self) -> None:
        texts = [(name, phrase.format(called.strip())) for name, names in NAMES.items()
                 for called in names for phrase in PHRASES]
        texts += [(name, text) for name, some in SENTENCES.items() for text in some]
        self.names = [name for name, _ in texts]
        counted = [Counter(terms(text)) for _, text in texts]
        users: dict[str, set] = {}
        for name, counts in zip(self.names, counted):
            for term in counts:  # the versions of a licence are one user of its words
                users.setdefault(term, set()).add(name if term[0].isdigit() else name.split("-")[0])
        self.place = {term: k for k, term in enumerate(users)}
        self.idf = np.array([1 + np.log(len(NAMES) / len(some)) for some in users.values()])
        self.vectors = np.stack([self.unit(counts) for counts in counted])
        self.main_term = self.vectors.argmax(1)  # a name does not count without it
        self.is_sentence = np.arange(len(texts)) >= len(texts) - sum(map(len, SENTENCES.values()))
        self.keys = set(self.key_terms())

    def unit(self, counts: Counter) -> np.ndarray:
        vector = np.zeros(len(self.place))
        for term, count in counts.items():
            if term in self.place:
                vector[self.place[term]] = count * self.idf[self.place[term]]
        return vector / max(np.linalg.norm(vector), 1e-9)

    def key_terms(self) -> list[str]:
        """Terms of which a sentence has at least one if any notice is as near as LEAST_COSINE."""
        keys, names = np.zeros(len(self.place), bool), list(self.place)
        for vector in self.vectors:
            for term in np.argsort(-vector * self.idf, kind="stable"):
                if np.linalg.norm(vector[~keys]) < LEAST_COSINE:
                    break
                keys[term] = True
        return [names[k] for k in np.flatnonzero(keys)]

    def found_in(self, sentence: str) -> Iterator[tuple[float, str]]:
        """Cosine and licence of the nearest notice of each run of known terms."""
        for known, run in groupby(terms(sentence), key=self.place.__contains__):
            counts = Counter(run) if known else {}
            if counts and not self.keys.isdisjoint(counts):
                weights = self.unit(counts)
                cosines = self.vectors @ weights * ((weights[self.main_term] > 0) | self.is_sentence)
                if CONTEXT.isdisjoint(counts):
                    cosines = cosines * self.is_sentence
                best = int(cosines.argmax())
                if cosines[best] >= LEAST_COSINE:
                    yield float(cosines[best]), self.names[best]


@functools.cache
def notices() -> Notices:
    return Notices()


def own_licence(text: str) -> tuple[int, float, str] | None:
    """Rank, cosine and licence of a text's best notice; an identifier line comes first."""
    stated = IDENTIFIER.search(text)
    if stated:
        return len(WEAKER) + 1, 1.0, re.sub(r"-only\b|-or-later\b|\+", "", stated[1])
    found = [(WEAKER.index(name) if name in WEAKER else len(WEAKER), round(cosine, 9), name)
             for paragraph in PARAGRAPH.split(text)
             for cosine, name in notices().found_in(LINE_START.sub(" ", paragraph))]
    return max(found, default=None)


def own_licences(files: DataFrame) -> DataFrame:
    """path, rank, cosine and own_license of every file that states a licence itself."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = "|".join(re.escape(k) for k in sorted(notices().keys))
        for batch in rows:  # most files have none of the words that a notice needs
            some = batch.filter(pc.match_substring_regex(
                batch.column("text"), rf"(?i)\b(?:{words})|licen[cs]e").fill_null(False))
            found = [(path, *own) for path, text in zip(*(c.to_pylist() for c in some.columns))
                     if (own := own_licence(text))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(
                    zip(*found) if found else [[]] * 4,
                    [pa.string(), pa.int64(), pa.float64(), pa.string()])],
                names=["path", "rank", "cosine", "own_license"])

    return files.select(F.col("path").cast("string"), "text").mapInArrow(
        batches, "path string, rank long, cosine double, own_license string")


def scan_licences(spark: SparkSession, files: DataFrame) -> DataFrame:
    """path, license, cosine, license_path and inherited for every distinct path.

    ``files`` has path (with / between folders) and text. An identifier line
    decides, then the closest notice of a file; ties go to the later name. Licences are
    named without "only" or "or later", and without a version where none is stated. All
    rights reserved counts where nothing else is stated. A file without a licence inherits
    from the nearest folder with a licence file that has one, the closest match
    and then the first path winning in a folder; otherwise license is null.
    Rows that repeat a path count as one file, and a null path as a file outside all folders.
    """
    ship_package(spark)
    stored = new_work_dir(spark, "licences")
    own_licences(files).write.parquet(stored)
    own = spark.read.parquet(stored).groupBy("path").agg(
        F.max(F.struct("rank", "cosine", "own_license")).alias("own")).select("path", "own.*")
    folder = F.regexp_extract("path", r"^(.*/)?[^/]*$", 1)
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    found = files.select("path").distinct().join(
        own.withColumnRenamed("path", "own_path"), F.col("path").eqNullSafe(F.col("own_path")),
        "left").drop("own_path").withColumn("folder", F.coalesce(folder, F.lit("")))

    licensed = own.filter(name.rlike(LICENCE_FILE)).withColumn("ancestor", folder)
    licensed = licensed.groupBy("ancestor").agg(F.min(F.struct(
        -F.col("rank"), -F.col("cosine"), F.col("path").alias("license_path"),
        F.col("own_license").alias("license"))).alias("given"))
    parts = F.split("folder", "/")
    above = found.select("folder").distinct().select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"),
                           F.when(n > 0, "/").otherwise("")))).alias("ancestor"))
    given = above.join(licensed, "ancestor").groupBy("folder").agg(
        F.max_by("given", F.length("ancestor")).alias("given"))
    inherits = F.col("own_license").isNull()
    return found.join(given, "folder", "left").select(
        "path", F.coalesce("own_license", "given.license").alias("license"), "cosine",
        F.when(inherits, F.col("given.license_path")).otherwise(F.col("path"))
        .alias("license_path"), (inherits & F.col("given").isNotNull()).alias("inherited"))
