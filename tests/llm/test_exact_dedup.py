"""Exact duplicates against a dictionary of normalised texts."""

import hashlib
import re
from collections import defaultdict

import pytest

from tremorcast.llm import exact_dedup

TEXTS = [
    None, "", " ", "\n\t ", "a b", "a  b", "a\r\n b", "a b", "A b", " a b", "x" * 9000, "x" * 9000, "x" * 8999 + "y",
    "x" * 8999 + "z", "é", "é", "a b",
]


@pytest.mark.parametrize("digest_all", [True, False])
@pytest.mark.parametrize("in_memory", [True, False])
def test_groups_equal_a_plain_comparison(spark, monkeypatch, digest_all, in_memory):
    if not in_memory:
        monkeypatch.setattr(exact_dedup, "BROADCAST_GROUPS", 0)
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS)] + [(4, "a b", "clash", 1), (None, "a b", "", 1), (None, "own", "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, prefix string, n int")
    groups = defaultdict(list)
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    for i, text, *_ in rows:
        groups[norm(text)].append(i)
    want = []
    for i, text, *_ in rows:
        ids = groups[norm(text)]
        keep = min((x for x in ids if x is not None), default=None)
        digest = hashlib.sha256(norm(text).encode()).hexdigest()
        want.append((i, keep, len(ids), i == keep, digest))
    got = [tuple(r) for r in exact_dedup.exact_duplicates(docs, digest_all=digest_all).collect()]
    if not digest_all:
        assert all(g[4] for g in got if g[2] > 1)
        got, want = [g[:4] for g in got], [w[:4] for w in want]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert exact_dedup.exact_duplicates(docs.limit(0), digest_all=digest_all).count() == 0
