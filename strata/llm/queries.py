"""Runnable jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (byte_bpe, exact_dedup, language_id, near_dedup, packing, sharding,
                        substring_dedup, token_files, vector_search, warc_files, whitening)
from strata.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids, and digest both."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    digested = encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256)
        .alias("ids_sha256"), "token_ids")
    return byte_bpe.decode(digested, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"),
                                    _tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_data").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, and which of the equal ones stays."""
    return exact_dedup.find_copies(_table(spark, folder, "documents"))


def token_files_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids as Arrow files and list the documents read back."""
    files, listed = new_work_dir(spark, "token-files"), new_work_dir(spark, "token-files-read")
    token_files.write_token_files(_table(spark, folder, "documents"), files,
                                  _tokenizer("byte_bpe_50k.json"))
    (token_files.read_token_files(spark, files)
     .withColumn("ids_crc32", F.crc32("token_data")).drop("token_data").write.parquet(listed))
    return token_files.with_corpus_start(spark.read.parquet(listed)).select(
        "doc_id", "start", "n_tokens", "ids_crc32")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of their labels."""
    docs = _table(spark, folder, "documents")
    dictionaries = language_id.learn_dictionaries(docs.filter(~language_id.held_out()))
    return language_id.identify(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score", "accepted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all others."""
    vectors = vector_search.quantised(_table(spark, folder, "embeddings"))
    return vector_search.top_k(vectors, vectors.filter("vec_id % 20 = 0"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_dedup.find_groups(spark, _table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of at most 64 MiB of text that each document goes to."""
    return sharding.assign_shards(spark, _table(spark, folder, "documents"), 64 << 20)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, normalise these, and list the records read back."""
    archives, normal = new_work_dir(spark, "warc"), new_work_dir(spark, "warc-normalised")
    warc_files.write_archives(_table(spark, folder, "pages"), archives)
    warc_files.normalise_archives(spark, archives, normal)
    return warc_files.read_archives(spark, normal)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the 32 largest principal components of all, with unit variance."""
    # Far from zero, as vectors that were never centred are.
    vectors = vector_search.quantised(_table(spark, folder, "embeddings")).withColumn(
        "vector", F.transform("vector", lambda x: x + 1_000_000))
    return whitening.whiten(spark, vectors)


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document an earlier one has too, and a digest of the others."""
    kept = substring_dedup.drop_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
