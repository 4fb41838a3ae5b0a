"""The corpus pipeline stage by stage. All personal data is made up for the test."""

import os
import random

import pytest

import corpus_pipeline as pipeline


def _docs(spark):
    rng = random.Random(4)
    words = "the of and market river signal winter engine letter garden window music paper bridge".split()
    text = lambda n: " ".join(rng.choices(words, k=n))
    rows = [(i, text(120 + i), "en", "web") for i in range(60)]
    rows += [(100, rows[3][1].replace(" ", "\n"), "en", "web"), (101, rows[4][1], None, None)]
    rows += [(102, rows[5][1] + " " + rows[5][1][:12], "en", "web"), (103, "mail me@x.example or 10.0.0.1 " + text(80), "en", "web")]
    rows += [(104, None, "en", None), (105, "123 456", "en", "web"), (106, "漢字かな" * 50, None, "web"), (None, text(50), "en", None)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, kept string"
    return spark.createDataFrame([(*r, len(r[1] or ""), "x") for r in rows], columns)


def test_each_stage_acts_on_what_the_last_one_kept(spark, scratch_dir):
    docs = _docs(spark)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    kept = {}
    for name, stage in pipeline.STAGES[:-1]:
        result = stage(spark, docs, "")
        assert result.columns == docs.columns
        path = os.path.join(scratch_dir, name.replace(" ", "-"))
        result.write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
    assert set(texts) - set(kept["language"]) == {104, 105, 106}
    assert set(kept["language"]) - set(kept["exact copies"]) == {100, 101}
    assert 103 in kept["near copies"] and None in kept["near copies"]
    masked = kept["personal data"]
    assert masked[103]["text"].startswith("mail [EMAIL] or [IP] ") and masked[103]["n_chars"] == len(masked[103]["text"])
    assert all(r["text"] == texts[i] for i, r in masked.items() if i != 103)
    packed = pipeline.packed_sequences(spark, docs, "").collect()
    assert {r["doc_id"] for r in packed} == set(masked)


@pytest.mark.parametrize("in_memory", [True, False])
@pytest.mark.parametrize("stage", [pipeline.exact_copies, pipeline.near_copies])
def test_repeated_and_missing_ids_lose_no_text(spark, monkeypatch, stage, in_memory):
    if not in_memory:
        monkeypatch.setattr(pipeline, "BROADCAST_IDS", 0)
    same, unique, other = ("the same text again and again", "a text that stands nowhere else at all", "one more text without an id of its own")
    rows = [(1, same, "a"), (2, same, "b"), (2, unique, "c"), (None, same, "d"), (None, other, "e"), (3, None, "f"), (4, "", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["key"] for r in kept.collect()) == ["a", "c", "e", "f"]


def test_of_copies_without_an_id_one_stays(spark):
    docs = spark.createDataFrame([(None, "x y"), (None, "x y"), (None, "x  y"), (None, "z")], "doc_id long, text string")
    kept = pipeline.exact_copies(spark, docs, "").collect()
    assert len(kept) == 2 and {r["text"].replace("  ", " ") for r in kept} == {"x y", "z"}


def test_stages_accept_an_empty_table(spark):
    docs = _docs(spark).limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0


def test_the_whole_pipeline_runs(spark, data_root):
    assert pipeline.run(spark, os.path.join(data_root, "sf0.001")).count() > 0
