"""Near-duplicate documents by consistent weighted sampling.

Documents are bags of five-word shingles weighted by TF-IDF. Improved
consistent weighted sampling draws shingles so that two documents draw the
same one with the probability of their weighted Jaccard similarity. Bands of
samples bring likely pairs together, and the exact weighted Jaccard similarity
of the two texts decides. Linked documents form a group. Documents are first
compared with the most central one of their band, which links most groups;
then every pair of a band that is still in different groups is compared.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrow_columns import binary_slices, text_slices
from strata.llm.hot_groups import join_group
from strata.llm.shingles import HASH_BITS, mixed, shingle_keys
from strata.operators.components import connected_components
from strata.session import new_work_dir

BANDS, SAMPLES_PER_BAND = 12, 4
SIMILARITY = 0.8
#: Central documents that a band is first compared with; pairs left over follow later.
CENTRES = 16
#: Larger bands are dealt out in parts of about so many documents, two of which meet at a time.
PART = 1000
#: Bytes of text whose shingles are counted together, and bytes of all text for each part of the hashes.
SLICE_BYTES, PART_BYTES = 8 << 20, 16 << 20
#: Bytes of text whose shingles are made at once: the work arrays fit into a processor's cache.
WORK_BYTES = 512 << 10
HASHES = np.uint64((1 << HASH_BITS) - 1)
#: How much more a shingle weighs that is in one document than one in all of them.
#: It is little, as the shingles of a large group of copies are common too.
RARE_BONUS = 0.25
#: Sampling takes weights on a grid of powers of this base.
WEIGHT_STEP, WEIGHT_LEVELS = 1.1, 128
DRAWS = 1 << 16


@functools.cache
def sampling_ranks() -> np.ndarray:
    """For each level of weight and each draw, the rank of the sampling value.

    The smallest value of a document's shingles wins. Two levels share a rank
    where the sampled weight is the same, which makes the samples consistent.
    """
    random = np.random.default_rng(7)
    r, c = random.gamma(2, 1, DRAWS), random.gamma(2, 1, DRAWS)
    beta = random.random(DRAWS)
    logs = np.log(WEIGHT_STEP) * np.arange(WEIGHT_LEVELS)[:, None]
    values = (np.log(c) - r * (np.floor(logs / r + beta) - beta) - r).ravel()
    order = np.argsort(values)
    values = values[order]
    ranks = np.zeros(len(values), np.uint32)
    ranks[order[1:]] = np.cumsum(values[1:] != values[:-1], dtype=np.uint32)
    return ranks.reshape(WEIGHT_LEVELS, DRAWS)


def shingle_weights(counts: np.ndarray, rarities: pa.Array) -> np.ndarray:
    """Term frequency times a mild inverse document frequency, for the shingles of some texts."""
    levels = np.frombuffer(b"".join(rarities.to_pylist()), np.uint8)
    return counts * (1 + RARE_BONUS * levels / 255)


def shingles_in_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of about WORK_BYTES of text, with the keys and counts of their shingles."""
    for start, stop in text_slices(texts, most_bytes=WORK_BYTES):
        yield start, stop, *shingle_keys(texts.slice(start, stop - start))


def _in_slices(docs: DataFrame) -> tuple[DataFrame, int, int]:
    """The documents dealt into slices of about SLICE_BYTES, their number, and that of the parts."""
    docs = docs.select("doc_id", F.lower("text").alias("text"))
    total, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    number = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // SLICE_BYTES + 1))
    return docs.withColumn("slice", number), total, size // PART_BYTES + 1


def _shingle_rarities(slices: DataFrame, total: int, parts: int) -> DataFrame:
    """How rare each shingle is in all documents: 0 if in every one, 255 if in a single one.

    Every slice sends its distinct shingles to the parts of all hashes, which add up the
    documents and answer with a byte for each shingle, in the order of the hashes.
    """
    bounds = np.array([(k << HASH_BITS) // parts for k in range(1, parts)], np.uint64)

    def shingles(documents: pa.Table) -> pa.Table:
        texts = documents.column("text").combine_chunks()
        names, counts = np.unique(np.concatenate(
            [keys & HASHES for *_, keys, _ in shingles_in_slices(texts)]), return_counts=True)
        ends = np.searchsorted(names, bounds)
        # Bytes of equal place stand together: the upper ones are alike and compress well.
        return pa.table({
            "slice": np.full(parts, documents.column("slice")[0].as_py()), "part": np.arange(parts),
            "hashes": pa.array([h.view(np.uint8).reshape(-1, 8).T.tobytes()
                                for h in np.split(names, ends)], pa.binary()),
            "documents": pa.array([c.astype(np.uint32).tobytes() for c in np.split(counts, ends)],
                                  pa.binary())})

    def rarities(part: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(h, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()
                  for h in part.column("hashes").to_pylist()]
        documents = np.frombuffer(b"".join(part.column("documents").to_pylist()), np.uint32)
        place = np.unique(np.concatenate(hashes), return_inverse=True)[1]
        share = np.bincount(place, documents) / total
        levels = np.round(-255 * np.log(share) / np.log(max(total, 2))).astype(np.uint8)[place]
        return pa.table({"slice": part.column("slice"), "part": part.column("part"), "rarities":
                         binary_slices(levels.tobytes(), np.cumsum([0, *map(len, hashes)]))})

    return (slices.groupBy("slice")
            .applyInArrow(shingles, "slice long, part long, hashes binary, documents binary")
            .groupBy("part").applyInArrow(rarities, "slice long, part long, rarities binary"))


def band_keys(keys: np.ndarray, weights: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text, a row of BANDS keys and one with a byte of every sample.

    Texts without words have zeros.
    """
    bands = np.zeros((texts, BANDS), np.uint64)
    samples = np.zeros((texts, BANDS * SAMPLES_PER_BAND), np.uint8)
    if not len(keys):
        return bands, samples
    levels = np.round(np.log(weights) / np.log(WEIGHT_STEP))
    ranks = sampling_ranks().ravel()
    base = np.minimum(levels, WEIGHT_LEVELS - 1).astype(np.uint64) * np.uint64(DRAWS)
    row = (keys >> np.uint64(HASH_BITS)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
    hashes = mixed(keys & HASHES)
    drawn, place = np.empty_like(hashes), np.empty_like(hashes)
    for sample in range(BANDS * SAMPLES_PER_BAND):
        seed = mixed(np.array([sample + 1], np.uint64))[0]
        np.multiply(hashes, np.uint64(2 * int(seed >> 1) + 1), out=drawn)
        np.right_shift(drawn, np.uint64(48), out=place)
        place += base
        # The rank, then 32 bits of the hash to decide between equal ranks.
        drawn >>= np.uint64(16)
        drawn.view(np.uint32)[1::2] = ranks[place.view(np.int64)]
        least = np.minimum.reduceat(drawn, first)
        samples[row[first], sample] = least & np.uint64(0xFF)
        band = bands[row[first], sample // SAMPLES_PER_BAND]
        bands[row[first], sample // SAMPLES_PER_BAND] = mixed(
            band * np.uint64(31) + least + np.uint64(1))
    return bands, samples


def similarities(a: pa.Array, b: pa.Array, rarities_a: pa.Array, rarities_b: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of each text of ``a`` with that of ``b``."""
    sides = []
    for texts, rarities in ((a, rarities_a), (b, rarities_b)):
        keys, counts = shingle_keys(texts)
        sides.append((keys, shingle_weights(counts, rarities)))
    (left, left_weights), (right, right_weights) = sides
    both, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    total = sum(np.bincount((k >> np.uint64(HASH_BITS)).astype(np.int64), w, len(a))
                for k, w in sides)
    shared = np.bincount((both >> np.uint64(HASH_BITS)).astype(np.int64),
                         np.minimum(left_weights[i], right_weights[j]), len(a))
    return shared / np.maximum(total - shared, 1e-9)


def _signed(docs: DataFrame) -> DataFrame:
    """Every document with its text in lower case, the rarities of its shingles, and its samples."""
    def signed(documents: pa.Table, answers: pa.Table) -> pa.Table:
        rarities = np.frombuffer(b"".join(answers.sort_by("part").column("rarities").to_pylist()), np.uint8)
        texts = documents.column("text").combine_chunks()
        found, columns = list(shingles_in_slices(texts)), []
        place = np.unique(np.concatenate([keys & HASHES for *_, keys, _ in found]), return_inverse=True)[1]
        bounds = np.cumsum([len(keys) for *_, keys, _ in found])
        for levels, (start, stop, keys, counts) in zip(np.split(rarities[place], bounds[:-1]), found):
            size = stop - start
            ends = np.searchsorted(keys >> np.uint64(HASH_BITS), np.arange(size + 1, dtype=np.uint64))
            own = binary_slices(levels.tobytes(), ends)
            bands, samples = band_keys(keys, shingle_weights(counts, own), size)
            columns.append((own, pa.ListArray.from_arrays(
                np.arange(size + 1, dtype=np.int32) * BANDS, pa.array(bands.astype(np.int64).ravel())),
                pa.array([s.tobytes() for s in samples], pa.binary())))
        digests = [hashlib.blake2b((t.as_py() or "").encode(), digest_size=16).digest() for t in texts]
        own, bands, samples = map(pa.chunked_array, zip(*columns))
        return pa.table({"doc_id": documents.column("doc_id"), "text": texts, "rarities": own,
                         "digest": pa.array(digests, pa.binary()), "bands": bands, "samples": samples})

    slices, total, parts = _in_slices(docs)
    return slices.groupBy("slice").cogroup(
        _shingle_rarities(slices, total, parts).groupBy("slice")).applyInArrow(
        signed, "doc_id long, text string, rarities binary, digest binary, bands array<long>, samples binary")


def _band_members(signed: DataFrame) -> DataFrame:
    """The documents of every band that has more than one, with the band's size."""
    keys = signed.select("doc_id", F.posexplode("bands").alias("band", "key")).filter("key != 0")
    sizes = keys.groupBy("band", "key").agg(F.count("*").alias("size")).filter("size > 1")
    return keys.join(sizes, ["band", "key"]).join(
        signed.select("doc_id", "samples").hint("merge"), "doc_id")


def central_pairs(samples: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of central documents and of those that share ``least`` samples with them.

    The most central document has the most samples that are usual in the band:
    the original of many edited copies, even where these are not like each other.
    """
    left, offsets = np.arange(len(samples)), 256 * np.arange(samples.shape[1])
    for _ in range(CENTRES):
        if len(left) < 2:
            return
        own = samples[left]
        usual = np.bincount((own + offsets).ravel(), minlength=256 * len(offsets)).reshape(
            -1, 256).argmax(1)
        centre = (own == usual).sum(1).argmax()
        near = (own == own[centre]).sum(1) >= least
        yield np.full(near.sum(), left[centre]), left[near]
        left = left[~near]


def _central(members: DataFrame, least: int) -> DataFrame:
    """Pairs (a, b) of a central document of a band and another of its documents."""
    def pairs(band: pa.Table) -> pa.Table:
        ids = band.column("doc_id").to_numpy()
        samples = np.frombuffer(b"".join(band.column("samples").to_pylist()), np.uint8)
        found = [np.zeros((2, 0), np.int64), *central_pairs(samples.reshape(len(ids), -1), least)]
        one, other = ids[np.concatenate(found, axis=1)]
        return pa.table({"one": one, "other": other})

    return (members.groupBy("band", "key").applyInArrow(pairs, "one long, other long")
            .filter("one != other").select(*_pair("one", "other")).distinct())


def links_between(texts: pa.Array, rarities: pa.Array, groups: np.ndarray,
                  similarity: float) -> np.ndarray:
    """Positions of texts of different groups that are alike, all pairs being compared.

    A text alike to several of another group is linked with one of them. An
    index from shingles to texts gives a text's similarity to all others at once.
    """
    found, names, sizes = [np.zeros((2, 0), np.int64)], *np.unique(groups, return_counts=True)
    parts = []
    for start, stop, keys, counts in shingles_in_slices(texts):
        parts.append(((keys >> np.uint64(HASH_BITS)).astype(np.int64) + start,
                      keys & HASHES, shingle_weights(counts, rarities.slice(start, stop - start))))
    row, hashes, weights = map(np.concatenate, zip(*parts))
    totals = np.bincount(row, weights, len(texts))
    bounds = np.searchsorted(row, np.arange(len(texts) + 1))
    order = np.argsort(hashes, kind="stable")
    _, shingle, having = np.unique(hashes, return_inverse=True, return_counts=True)
    starts = np.cumsum(having) - having
    row_of, weight_of = row[order], weights[order]
    for i in np.flatnonzero(groups != names[sizes.argmax()]):
        own = slice(bounds[i], bounds[i + 1])
        many = having[shingle[own]]
        place = np.arange(many.sum()) + np.repeat(
            starts[shingle[own]] - np.cumsum(many) + many, many)
        shared = np.bincount(row_of[place], np.minimum(
            weight_of[place], np.repeat(weights[own], many)), len(texts))
        alike = np.flatnonzero((shared >= similarity * np.maximum(
            totals + totals[i] - shared, 1e-9)) & (groups != groups[i]))
        alike = alike[np.unique(groups[alike], return_index=True)[1]]
        found.append(np.stack([np.full(len(alike), i), alike]))
    return np.concatenate(found, axis=1)


def _open_links(members: DataFrame, texts: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between the groups that a band still has after its central documents."""
    def links(cell: pa.Table) -> pa.Table:
        ids = cell.column("doc_id").to_numpy()
        one, other = ids[links_between(
            cell.column("text").combine_chunks(), cell.column("rarities").combine_chunks(),
            cell.column("group").to_numpy(), similarity)]
        return pa.table({"one": one, "other": other})

    grouped = members.join(groups.hint("merge"), F.col("doc_id") == F.col("node"), "left").select(
        "band", "key", "size", "doc_id", F.coalesce("component", "doc_id").alias("group"))
    still_open = grouped.groupBy("band", "key").agg(
        F.min("group").alias("least"), F.max("group").alias("most")).filter("least != most")
    parts = F.ceil(F.col("size") / PART)
    part = F.pmod(F.xxhash64("doc_id"), parts)
    cells = (grouped.join(still_open.select("band", "key"), ["band", "key"])
             .select("*", part.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("met"))
             .select("band", "key", "doc_id", "group", F.least("part", "met").alias("part"),
                     F.greatest("part", "met").alias("met")))
    return (cells.join(texts.hint("merge"), "doc_id").groupBy("band", "key", "part", "met")
            .applyInArrow(links, "one long, other long").select(*_pair("one", "other")).distinct())


def _pair(one: str, other: str) -> list[Column]:
    return [F.greatest(one, other).alias("a"), F.least(one, other).alias("b")]


def _compared(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in rows:
            for start, stop in text_slices(
                    whole.column("text_a"), whole.column("text_b"), most_bytes=WORK_BYTES):
                batch = whole.slice(start, stop - start)
                alike = similarities(*(batch.column(name) for name in (
                    "text_a", "text_b", "rarities_a", "rarities_b")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("a"), batch.column("b"), pa.array(alike >= similarity)],
                    names=["a", "b", "alike"])

    side = {name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"),
                               F.col("rarities").alias(f"rarities_{name}")) for name in "ab"}
    return pairs.join(side["a"], "a").join(side["b"], "b").mapInArrow(
        batches, "a long, b long, alike boolean")


def find_links(spark: SparkSession, signed: DataFrame, folder: str, similarity: float) -> DataFrame:
    """Pairs (a, b) of documents that are alike, to connect each group.

    Every two documents of a band are compared unless they are in one group
    already. In a band of two, those are left out that share too few samples: a
    pair just alike enough has five standard deviations more.
    """
    drawn = BANDS * SAMPLES_PER_BAND
    least = int(drawn * similarity - 5 * np.sqrt(drawn * similarity * (1 - similarity)))
    _band_members(signed).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    _central(members, least).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    # The same plan at every size: texts move once, by doc_id.
    needed = members.filter("size > 2").select("doc_id").union(
        pairs.select(F.explode(F.array("a", "b")))).distinct()
    signed.select("doc_id", "text", "rarities").join(needed.hint("merge"), "doc_id").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    _compared(pairs, texts, similarity).filter("alike").select("a", "b").write.parquet(
        f"{folder}/central")
    central = spark.read.parquet(f"{folder}/central")
    _open_links(members.filter("size > 2"), texts, connected_components(spark, central),
                similarity).write.parquet(f"{folder}/open")
    return central.union(spark.read.parquet(f"{folder}/open"))


def find_groups(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, group_id (the group's smallest doc_id) and kept (it is that one) of every row.

    ``docs`` has doc_id, unique and not null, and text; case is ignored. Equal
    texts, null and empty ones too, are a group whatever their words. A
    document without a link is a group of its own.
    """
    folder = new_work_dir(spark, "near-dedup")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    _signed(docs).write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    equal = signed.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    texts = signed.join(equal.select(F.col("first_id").alias("doc_id")), "doc_id")
    links = find_links(spark, texts, folder, similarity)
    groups = connected_components(spark, links)
    (equal.join(groups, F.col("first_id") == F.col("node"), "left")
     .select("digest", "copies", F.coalesce("component", "first_id").alias("group_id"))
     .write.parquet(f"{folder}/groups"))
    return (join_group(signed.select("doc_id", "digest"), spark.read.parquet(f"{folder}/groups"),
                       "digest", "copies")
            .select("doc_id", "group_id", (F.col("doc_id") == F.col("group_id")).alias("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with one of each group; those that share a doc_id, or have none, all stay."""
    copies = find_groups(spark, docs).groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.max("kept").alias("kept")).filter("rows = 1 and not kept")
    return docs.join(copies.select("doc_id").hint("merge"), "doc_id", "left_anti").select(docs.columns)
