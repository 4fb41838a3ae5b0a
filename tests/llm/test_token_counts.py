"""Token counts against the tokenizers library, and what the store saves."""

import os
import random

import pytest
from tokenizers import Tokenizer

from tremorcast.llm import queries, token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = [
    None, "", " ", "  \n\t ", "a  b   c \n  d", "<|endoftext|>", "x<|endoftext|>  y", "don't  stop now\x1c!\x1c !",
    "日本語 🎉🎉", "é​", "x" * 5000, "word " * 3000, "\x00", "a  b   c \n  d",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def _docs(spark, texts):
    rows = [(i if i else None, t, b"clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest binary, n_tokens int")


def test_counts_equal_the_library(spark, library, scratch_dir):
    rng = random.Random(3)
    parts = ["a", "The", "ing", " ", "  ", "\n", "\t", "é", "ß", "12", "'s", "...", "\x1c", "\x85", "　", "<|endoftext|>", "汉"]
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(300)]
    found = {r["doc_id"] or 0: r for r in token_counts.count_tokens(_docs(spark, texts), PATH, f"{scratch_dir}/store").collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i]["n_tokens"] == len(library.encode(text or "", add_special_tokens=False).ids), repr(text)
        assert found[i]["n_bytes"] == len((text or "").encode())


def test_only_new_texts_are_encoded_and_stored(spark, scratch_dir, monkeypatch):
    store = f"{scratch_dir}/store"
    first = token_counts.count_tokens(_docs(spark, ["one", "two", "two", None, ""]), PATH, store)
    assert spark.read.parquet(store).count() == 3
    again = token_counts.count_tokens(_docs(spark, ["two", "three four", "one"]), PATH, store)
    assert spark.read.parquet(store).count() == 4
    assert sorted(r["n_tokens"] for r in again.collect()) == [1, 1, 2]
    assert sorted(r["n_tokens"] for r in first.collect()) == [0, 0, 1, 1, 1]
    assert token_counts.count_tokens(_docs(spark, ["x"]).limit(0), PATH, store).count() == 0
    # Stored counts are used: a wrong one comes back.
    wrong = spark.read.parquet(store).withColumn("n_tokens", token_counts.F.lit(99).cast("long"))
    wrong.write.partitionBy("tokenizer").parquet(f"{scratch_dir}/wrong")
    used = token_counts.count_tokens(_docs(spark, ["two"]), PATH, f"{scratch_dir}/wrong")
    assert [r["n_tokens"] for r in used.collect()] == [99]
    # Another version of the vocabulary finds nothing.
    monkeypatch.setattr(token_counts, "tokenizer_version", lambda path: "other")
    fresh = token_counts.count_tokens(_docs(spark, ["two"]), PATH, f"{scratch_dir}/wrong")
    assert [r["n_tokens"] for r in fresh.collect()] == [1]


def test_the_job_counts_every_document(spark, data_root, library):
    folder = f"{data_root}/sf0.001"
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.document_token_counts(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n = len(library.encode(texts[r["doc_id"]], add_special_tokens=False).ids)
        assert tuple(r) == (r["doc_id"], len(texts[r["doc_id"]].encode()), n, n > 512)
