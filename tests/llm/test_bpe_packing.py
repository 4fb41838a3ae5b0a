"""Tokenising and packing against the tokenizers library and exact accounting."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tremorcast.llm import bpe, packing

ODD_TEXTS = [
    None, "", "   \n\t", "Hello  World's\n\n123 don't", "Σας ΣΑΣ İstanbul ﬁx é",
    "<|endoftext|>x <|STARTOFTEXT|> a\x1cb \x00", "日本語のテキスト 🎉🎉", "\u0130\u0327", "x" * 5000, "word " * 3000, "Hello  World's\n\n123 don't",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(bpe.default_tokenizer())


def _docs(spark, texts):
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, length int")


def test_encoding_and_decoding_equal_the_library(spark, tokenizer):
    rng = random.Random(5)
    letters = "aàbßcdeéfghiïjk'- .,!?0123\n\tΣσÉ日本"
    texts = ODD_TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 400))) for _ in range(60)]
    rows = {r["doc_id"]: r for r in bpe.encode(_docs(spark, texts), bpe.default_tokenizer()).collect()}
    digests = {r["doc_id"]: r for r in bpe.encode_digests(_docs(spark, texts), bpe.default_tokenizer()).collect()}
    assert len(rows) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert rows[i]["ids"] == ids
        assert rows[i]["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)
        assert digests[i]["n_tokens"] == len(ids)


def test_empty_tables(spark):
    empty = _docs(spark, ["x"]).limit(0)
    assert bpe.encode(empty, bpe.default_tokenizer()).count() == 0
    assert packing.pack_documents(empty, bpe.default_tokenizer()).count() == 0


@pytest.mark.parametrize("seed", range(30))
def test_patterns_place_every_length_once(seed):
    rng = random.Random(seed)
    limit = rng.choice([7, 64, 2048])
    histogram = {rng.randint(1, limit): rng.randint(1, 10 ** rng.randint(0, 6)) for _ in range(rng.randint(0, limit))}
    placed = Counter()
    for uses, parts in packing.packing_patterns(histogram, limit):
        assert uses > 0 and sum(length * repeats for length, repeats in parts) <= limit
        for length, repeats in parts:
            placed[length] += uses * repeats
    assert placed == Counter(histogram)


def test_sequences_hold_every_token_once_without_gaps(spark, tokenizer):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["some words here " * rng.randint(0, 60) for _ in range(300)]
    rows = packing.pack_documents(_docs(spark, texts), bpe.default_tokenizer(), max_tokens=128).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(range(len(texts)))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]])
            at += r["length"]
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 128
    total = sum(r["length"] for r in rows)
    assert sorted(sequences) == list(range(len(sequences)))
    assert total / (128 * len(sequences)) > 0.9
