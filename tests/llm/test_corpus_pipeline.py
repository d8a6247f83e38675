"""The whole corpus pipeline, and the rows that it must not lose."""

from __future__ import annotations

import corpus_pipeline
from strata.llm import near_dedup


def test_pipeline_packs_one_document_of_each_group(spark, small_folder):
    docs = spark.read.parquet(f"{small_folder}/documents.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, small_folder).select("doc_id").distinct().collect()}
    groups = {r.doc_id: r.group_id for r in near_dedup.find_groups(spark, docs).collect()}
    kept = [groups[i] for i in packed]
    assert len(kept) == len(set(kept)) and len(set(groups.values()) - set(kept)) < 0.05 * len(groups)


def test_documents_without_labels_all_stay(spark):
    docs = spark.createDataFrame([(1, "Some words.", None), (2, None, None)],
                                 "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 2


def test_near_copies_lose_no_text_of_a_repeated_id(spark):
    x, y = (" ".join(f"{name}{k}" for k in range(50)) for name in "xy")
    docs = spark.createDataFrame([(3, x), (3, y), (1, y), (4, y), (None, x), (None, "z")],
                                 "doc_id long, text string")
    kept = [tuple(r) for r in near_dedup.drop_near_copies(spark, docs).collect()]
    assert sorted(kept, key=str) == sorted([(3, x), (3, y), (1, y), (None, x), (None, "z")], key=str)
