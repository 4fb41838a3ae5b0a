"""Held-out accuracy and odd rows of language identification."""

import os

from pyspark.sql import functions as F

from tremorcast.llm.language_id import fit_language_model, identify_languages


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    model = fit_language_model(docs.where(part != 2))
    held = identify_languages(docs.where(part == 2), model).join(docs, "doc_id")
    total, right, rejected = held.agg(
        F.count(F.lit(1)), F.sum((F.col("lang_pred") == F.col("lang")).cast("int")), F.sum(F.col("rejected").cast("int"))
    ).first()
    assert total > 200 and right / total > 0.97 and rejected / total < 0.01


def test_odd_rows(spark):
    rows = [(i, "the quick brown fox and the lazy dog " * 3 + str(i), "en") for i in range(30)]
    rows += [(100 + i, "der schnelle braune fuchs und der faule hund " * 3 + str(i), "de") for i in range(30)]
    odd = [(200, None, "en"), (201, "", None), (202, "123 !?", "de"), (203, "the dog", None), (204, "漢字かな交じり文" * 20, "en"), (205, "Der Hund " * 20_000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = fit_language_model(docs.where("doc_id < 200"))
    got = {r["doc_id"]: r for r in identify_languages(docs.withColumn("score", F.lit("x")), model).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(got[i]["lang_pred"] == lang and not got[i]["rejected"] for i, _, lang in rows)
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 and got[i]["rejected"] for i in (200, 201, 202))
    assert got[203]["lang_pred"] == "en" and got[205]["lang_pred"] == "de"
    assert got[204]["rejected"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert identify_languages(docs.limit(0), model).count() == 0
    nothing = fit_language_model(docs.limit(0))
    assert {r["lang_pred"] for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_a_text_copied_often_does_not_hide_its_language(spark):
    rows = [(f"the quick brown fox and the lazy dog {'again ' * (i % 7)}{i}", "en") for i in range(60)]
    rows += [(f"der schnelle braune fuchs und der faule hund {'wieder ' * (i % 7)}{i}", "de") for i in range(60)]
    copied = spark.range(30_000).select(F.lit("ein oft kopierter text").alias("text"), F.lit("de").alias("lang"))
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string").union(copied), sample_texts=20)
    assert set(model.languages) == {"de", "en"}


def test_a_language_that_was_not_learned_is_rejected(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where(F.length("text") > 300)
    for foreign in ("de", "en"):
        model = fit_language_model(docs.where(F.col("lang") != foreign))
        found = identify_languages(docs.where(F.col("lang") == foreign), model)
        total, rejected = found.agg(F.count(F.lit(1)), F.sum(F.col("rejected").cast("int"))).first()
        assert total > 50 and rejected / total > 0.95, foreign
