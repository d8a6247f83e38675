"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language
gets a Zstandard raw-content dictionary of labelled text; a document is
compressed with every dictionary, and the smallest result names its language.
Where two languages come out nearly alike the document is rejected.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.arrow_columns import schema_with, with_columns

UNDETERMINED = "und"
#: Labelled rows for each language, and characters of each, that dictionaries hold at most.
SAMPLE_ROWS, SAMPLE_CHARACTERS = 1000, 1000
#: Rows that all dictionaries hold together; beyond 50 languages each gets an equal share of them.
ROWS_IN_ALL = 50_000
#: Languages that are learned, those with most labelled rows first; rarer labels are never predicted.
MOST_LANGUAGES = 1000
#: Texts are compressed in pieces, so a long text keeps profiting from the dictionary.
PIECE_BYTES = 2048
LEVEL = 3
#: Least share by which the runner-up's result must be larger.
LEAST_MARGIN = 0.003
LETTER = regex.compile(r"\p{L}")


def learn_dictionaries(labelled: DataFrame, seed: int = 0) -> dict[str, bytes]:
    """A dictionary for each non-null lang, from a bounded random sample of its rows.

    ``labelled`` has doc_id, text and lang. About SAMPLE_ROWS rows of each
    language are drawn by a hash of doc_id and text, and their first
    SAMPLE_CHARACTERS characters kept. Rows that repeat both count once, so the
    sample that reaches the driver is bounded whatever the ids are.
    """
    usable = (labelled.filter("lang is not null and length(text) > 0")
              .withColumn("drawn", F.xxhash64("doc_id", "text", F.lit(seed))))
    counts = (usable.groupBy("lang").agg(F.count("*").alias("rows"), F.approx_count_distinct("drawn").alias("texts"))
              .orderBy(F.desc("rows"), "lang").limit(MOST_LANGUAGES).collect())
    if not counts:
        return {}
    each = min(SAMPLE_ROWS, ROWS_IN_ALL // len(counts))
    # A label with few texts is taken whole, however the estimate of their number errs.
    shares = F.create_map(*(F.lit(x) for row in counts for x in (
        row["lang"], 1.0 if row["texts"] <= each else each / row["texts"])))
    place = F.pmod("drawn", F.lit(1 << 30)) / (1 << 30)
    rows = (usable.filter(place < F.try_element_at(shares, F.col("lang")))
            .select("lang", F.substring("text", 1, SAMPLE_CHARACTERS).alias("text"), "doc_id", "drawn")
            .dropDuplicates(["lang", "drawn"]).collect())
    samples: dict[str, list[str]] = {row["lang"]: [] for row in counts}
    for row in sorted(rows, key=lambda r: (r["doc_id"] is None, r["doc_id"], r["text"])):
        samples[row["lang"]].append(row["text"])
    return {lang: "\n".join(texts[: 2 * each]).lower().encode()
            for lang, texts in sorted(samples.items()) if texts}


@functools.lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list:
    found = []
    for _, content in dictionaries:
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=PIECE_BYTES, dict_size=len(content), min_match=3,
            write_content_size=False, write_dict_id=False)
        data.precompute_compress(compression_params=settings)
        found.append(zstandard.ZstdCompressor(
            dict_data=data, compression_params=settings).compress)
    return found


def compressed_sizes(text: str, compressors: list) -> list[int]:
    data = text.lower().encode()
    pieces = [data[at:at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
    return [sum(len(compress(piece)) for piece in pieces) for compress in compressors]


def identify(docs: DataFrame, dictionaries: dict[str, bytes],
             least_margin: float = LEAST_MARGIN) -> DataFrame:
    """Add lang_pred, score and accepted to every row, from the whole ``text`` alone.

    ``score`` is the share of bytes that the best dictionary saves against the
    second best, 0 to 1 (1 with one language only). A text that is null or has
    no letter is ``und`` with score 0, as is any text when nothing was
    learned. Equal sizes go to the first language by name. ``accepted`` is
    false for ``und`` and where the score is below ``least_margin``. Existing
    columns of these names are replaced.
    """
    languages = list(dictionaries)

    def one(text: str | None, compressors: list) -> tuple[str, float]:
        if not text or not languages or not LETTER.search(text):
            return UNDETERMINED, 0.0
        sizes = compressed_sizes(text, compressors)
        best = min(range(len(sizes)), key=sizes.__getitem__)
        others = sizes[:best] + sizes[best + 1:]
        return languages[best], 1 - sizes[best] / min(others) if others else 1.0

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(tuple(dictionaries.items()))
        for batch in rows:
            found = [one(text.as_py(), compressors) for text in batch.column("text")]
            yield with_columns(batch, {
                "lang_pred": pa.array([lang for lang, _ in found], pa.string()),
                "score": pa.array([score for _, score in found], pa.float64()),
                "accepted": pa.array([lang != UNDETERMINED and score >= least_margin
                                      for lang, score in found], pa.bool_())})

    kept = docs.drop("lang_pred", "score", "accepted")
    return kept.mapInArrow(batches, schema_with(
        kept, "lang_pred string, score double, accepted boolean"))


def held_out() -> Column:
    """A quarter of the documents, by a checksum of their doc_id, that nothing is learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
