"""SimHash groups against all pairs compared one by one."""

import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest
import xxhash

from tremorcast.llm import simhash
from tremorcast.llm.components import connected_components


def _union(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_repeated_links(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, n) for n in range(101, 140)] + [(5, 5), (200, 201), (201, 200)]
    links += [(rng.randint(300, 500), rng.randint(300, 500)) for _ in range(120)]
    frame = spark.createDataFrame([*links, (None, 7), (8, None)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(frame).collect()}
    real = [(a, b) for a, b in links if a != b]
    assert got == _union({n for link in real for n in link}, real)
    assert connected_components(frame.limit(0)).count() == 0


def _plain_fingerprint(text):
    words = [w for w in text.encode().lower().split() if w]
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_texts_group_as_all_pairs_do(spark):
    rng = random.Random(9)
    words = ["alpha", "Beta", "gamma", "é", "delta x", "omega", "tau"]
    base = [" ".join(rng.choices(words, k=300)) for _ in range(12)]
    texts = [None, "", " \n ", "one", "ONE", "one two three"]
    for text in base:
        texts.append(text)
        for _ in range(5):
            parts = text.split(" ")
            for _ in range(rng.randint(0, 6)):
                parts[rng.randrange(len(parts))] = rng.choice(words)
            texts.append("\t ".join(parts))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: _plain_fingerprint(t or "") for i, t in enumerate(texts)}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {i: r["fingerprint"] % 2**64 for i, r in got.items()} == prints
    assert {i: r["component_id"] for i, r in got.items()} == _union(prints, near)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("limit", [simhash.MAX_CELL_VARIANTS, 60_000])
def test_crowded_cells_lose_no_link(spark, limit):
    """Dense balls of fingerprints, also with a limit so low that cells are split."""
    rng = random.Random(4)
    prints = set()
    for _ in range(6):
        centre = rng.getrandbits(64)
        prints.add(centre)
        for _ in range(120):
            value = centre
            for _ in range(rng.randint(1, 9)):
                value ^= 1 << rng.randrange(64)
            prints.add(value)
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = simhash.near_links(frame, 4, limit)
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 4]
    want = _union(signed, near)
    assert {p: got.get(p, p) for p in signed} == want


def test_the_largest_cell_needs_little_memory():
    depth, half = 8, 2
    n = simhash.MAX_CELL_VARIANTS // len(simhash._flips(depth, 64, half))
    prints = np.random.default_rng(3).integers(0, 1 << 56, n)
    cell = pd.DataFrame({"fingerprint": prints, "flipped": np.zeros(n, dtype=np.int64)})
    tracemalloc.start()
    try:
        simhash._cell_links(depth, half)(cell)
        assert tracemalloc.get_traced_memory()[1] < 150_000_000
    finally:
        tracemalloc.stop()
