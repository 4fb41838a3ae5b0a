"""Token alignment against a comparison of whole texts, token by token."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from tremorcast.llm import alignment, queries

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
ODD_TEXTS = [
    None, "", " ", "   ", "a", "a ", " a  b ", "a\n b\n\n  c", "<|endoftext|> <s>", "▁ changed", "x" * 3000,
    "日本語 🎉🎉 é", "<0x41>", "the the the end", "the end", "the end", "word " * 2000, "\x00\x1c \x85",
]


@pytest.fixture(scope="module")
def libraries():
    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    return a, b


def _ends(tokens):
    end, ends = 0, []
    for token in tokens:
        end += len(token)
        ends.append(end)
    return ends


def _brute_force(texts, libraries):
    """The wanted columns per text and the number of documents per pair."""
    a, b = libraries
    # Characters of the byte-level alphabet, found by asking the library for every character's own.
    shown = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    byte_of = {}
    for code in [*range(0x250), 0x400, 0x7FF, *range(0x800, 0xD800, 64), *range(0x10000, 0x110000, 4096), *range(0x1F380, 0x1F3C0)]:
        for byte, character in zip(chr(code).encode(), shown.pre_tokenize_str(chr(code))[0][0], strict=True):
            byte_of[character] = byte
    found, counts = [], Counter()
    for text in texts:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids
        ids_b = b.encode(text or "")
        tokens_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        tokens_b = [
            bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
            for i in ids_b
        ]
        if not text or not b"".join(tokens_a) == b"".join(tokens_b) == (" " + text).encode():
            found.append(None)
            continue
        ends_a, ends_b = _ends(tokens_a), _ends(tokens_b)
        links, j = [], 0
        for i, end in enumerate(ends_a):
            start = end - len(tokens_a[i])
            while ends_b[j] <= start:
                j += 1
            k = j
            while k < len(ends_b) and ends_b[k] - len(tokens_b[k]) < end:
                links.append((ids_a[i], ids_b[k]))
                k += 1
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            i_end, j_end = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            groups.append(",".join(map(str, ids_a[i:i_end])) + "|" + ",".join(map(str, ids_b[j:j_end])))
            i, j = i_end, j_end
        counts.update(set(links))
        found.append((len(ids_a), len(ids_b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = defaultdict(int)
    for (first, _), n in counts.items():
        most[first] = max(most[first], n)
    rows = []
    for row in found:
        if row is None:
            rows.append((0, 0, 0, 0, 0, 0, ""))
            continue
        *sizes, links, digest = row
        best = sum(counts[pair] == most[pair[0]] for pair in links)
        rows.append((*sizes, len(links), best, sum(counts[pair] for pair in links), digest))
    return rows, counts, most


def _texts():
    rng = random.Random(9)
    parts = ["a", "The", "ing", "end", " ", " ", "  ", "\n", "\t", "é", "ß", "12", "'s", "...", "\x1c", "日", "🎉", "<s>", "▁"]
    return ODD_TEXTS + ["".join(rng.choices(parts[: rng.choice([10, 18, 19])], k=rng.randint(1, 30))) for _ in range(250)]


@pytest.mark.parametrize("merged_runs", [2, 256])
def test_alignment_equals_a_plain_comparison(spark, libraries, monkeypatch, merged_runs):
    monkeypatch.setattr(alignment, "MERGED_RUNS", merged_runs)
    texts = _texts()
    docs = spark.createDataFrame([(i or None, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, docs string, n_a int")
    found = alignment.Alignment(docs.repartition(9), *PATHS)
    rows, counts, most = _brute_force(texts, libraries)
    got = {r["doc_id"] or 0: tuple(r[c] for c in COLUMNS) for r in found.documents().collect()}
    assert got == dict(enumerate(rows))
    pairs = {(r["a_id"], r["b_id"]): (r["documents"], r["best"]) for r in found.pair_counts().collect()}
    assert pairs == {pair: (n, n == most[pair[0]]) for pair, n in counts.items()}


def test_numbers_too_large_for_one_entry(monkeypatch):
    pair = alignment._leading(50_000) | 7
    entry = pair << alignment._COUNT_BITS
    full = alignment._packed(alignment.np.array([entry | alignment._COUNT]))
    runs = alignment.pa.table({"bucket": [0] * 3, "part": [0] * 3, "run": [full] * 3})
    merged = alignment._merge_runs(runs).column("run").to_pylist()
    assert list(alignment._merged([*merged, full])) == [(pair, 4 * alignment._COUNT)]
    assert alignment._first_id(alignment.np.array([pair])).tolist() == [50_000]


def test_empty_table_and_small_blocks(spark, monkeypatch, libraries):
    docs = spark.createDataFrame([(1, "x"), (1, "x"), (2, "x y"), (3, None)], "doc_id long, text string")
    assert alignment.align_tokens(docs.limit(0), *PATHS).count() == 0
    want = sorted(zip([1, 1, 2, 3], _brute_force(["x", "x", "x y", None], libraries)[0], strict=True))
    got = [(r["doc_id"], tuple(r[c] for c in COLUMNS)) for r in alignment.align_tokens(docs, *PATHS).collect()]
    assert sorted(got) == want


def test_the_job_aligns_every_document(spark, data_root, libraries):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    rows, *_ = _brute_force([d["text"] for d in docs], libraries)
    got = {r["doc_id"]: tuple(r[c] for c in COLUMNS) for r in queries.token_alignments(spark, folder).collect()}
    assert got == {d["doc_id"]: row for d, row in zip(docs, rows, strict=True)}
