"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from souk.llm import boilerplate
from souk.llm.storage import stored, told_apart, without
from tests.plans import plan_text


def test_stages_keep_clean_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.columns == columns
    assert 0.7 * before < docs.count() < before


def test_copies_of_a_whole_page_survive_boilerplate_removal(spark):
    rows = [(i, "same page\nall over", "en", "s", 18) for i in range(5)] + [(9, "same page\nown words", "en", "s", 19)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.drop_boilerplate(spark, docs, "").collect()}
    assert found[0] == ("same page\nall over", 18) and found[9] == ("own words", 9) and len(found) == 6


def test_near_copies_reach_the_next_stage_whole(spark):
    """Made-up pages: five copies differ in their last line, and three other pages share a menu with them."""
    shared = "\n".join(" ".join(f"word{k}x{i}" for i in range(12)) for k in range(8))
    texts = [f"home news contact\n{shared}\nedited {i}" for i in range(5)] + [f"home news contact\npage {i} of its own" for i in range(3)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: r.text for r in corpus_pipeline.drop_boilerplate(spark, docs, "").collect()}
    assert found == {i: t.removeprefix("home news contact\n") for i, t in enumerate(texts)}


def test_repeated_rows_leave_one_and_odd_rows_pass(spark):
    """Made-up rows: an exactly repeated row, nulls in every column and a column of its own."""
    rows = [(1, "one two three four five six", "en", "s", 27, "x")] * 3 + [(2, None, None, None, None, None), (3, "seven eight nine ten eleven twelve", "en", None, 34, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, lines string")
    plain = corpus_pipeline.drop_boilerplate(spark, docs, "")
    assert sorted(map(str, plain.collect())) == sorted(map(str, docs.collect()))
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, plain, "").collect()) == [1, 2, 3]
    for _, stage in corpus_pipeline.STAGES[1:3]:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_texts_stay_in_place_while_lines_are_counted(spark, small, monkeypatch):
    columns, count = [], boilerplate.repeated_lines
    monkeypatch.setattr(boilerplate, "repeated_lines", lambda pages: columns.append(pages.columns) or count(pages))
    docs = spark.read.parquet(f"{small}/documents.parquet")
    assert corpus_pipeline.drop_boilerplate(spark, docs, small).count() == docs.count()
    assert columns == [["doc_id", "host", "copy", "found"]] * 2


def test_few_leaks_are_sent_to_the_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    assert "hashpartitioning" not in plan_text(corpus_pipeline.drop_benchmark_leaks(spark, docs, small), "simple")


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:4]])
def test_texts_of_untouched_documents_stay_in_place(spark, small, stage):
    """With ids too many to send to all tasks, which no broadcasts stand for here."""
    rows = spark.read.parquet(f"{small}/documents.parquet")
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows.collect(), 4), rows.schema).withColumn("part", F.spark_partition_id())
    least = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = stored(stage(spark, docs, small).withColumn("now", F.spark_partition_id()), "places")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", least)
    together = found.groupBy("now").agg(F.count_distinct("part").alias("parts"), F.count("*").alias("n"))
    assert together.agg(F.sum(F.when(F.col("parts") == 1, F.col("n")).otherwise(0))).first()[0] > 0.6 * found.count()


def test_ids_tell_documents_apart(spark):
    docs = spark.createDataFrame([(i, "text") for i in (*range(-500, 500), 7, None)], "doc_id long, text string")
    ids = docs.where("doc_id % 5 = 0").select("doc_id")
    near, far = told_apart(docs, ids)
    assert near.count() + far.count() == docs.count() and far.where("doc_id % 5 = 0").isEmpty()
    assert 200 <= near.count() < 250
    assert sorted(map(str, without(docs, ids).collect())) == sorted(map(str, docs.where("doc_id is null or doc_id % 5 <> 0").collect()))
