"""Every corpus job over the smallest tables, column by column, against plain
Python over the same rows."""

import base64
import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.test_pii import _plain_spans
from tests.llm.test_secret_scan import _plain as plain_secrets
from tests.llm.test_simhash import _plain_fingerprint, _union
from tremorcast.llm import bpe, queries


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def texts(docs):
    return {i: r["text"] or "" for i, r in docs.items()}


@pytest.fixture(scope="module")
def ids(texts):
    library = Tokenizer.from_file(bpe.default_tokenizer())
    return {i: library.encode(text, add_special_tokens=False).ids for i, text in texts.items()}


def _rows(frame, key="doc_id"):
    rows = frame.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_packed_pieces(spark, folder, ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.pack_sequences(spark, folder).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    assert set(pieces) == set(ids)
    for i, found in pieces.items():
        tokens, at = [*ids[i], 1], 0
        for r in sorted(found, key=lambda r: r["start"]):
            part = np.array(tokens[at : at + r["length"]], "<u4").tobytes()
            assert (r["start"], r["ids_crc32"], r["doc_tokens"]) == (at, zlib.crc32(part), len(tokens))
            at += r["length"]
        assert at == len(tokens)
    for found in sequences.values():
        at = 0
        for r in sorted(found, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 2048


def test_near_duplicate_embeddings(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    label = next(c for c in rows.columns if c == "label")
    vector = next(c for c in rows.columns if c not in ("vec_id", label))
    groups, nodes = defaultdict(list), []
    for r in rows.collect():
        nodes.append(r["vec_id"])
        values = r[vector]
        good = values is not None and None not in values and np.isfinite(values).all() and np.any(values)
        if good and r[label] is not None:
            groups[r[label]].append((r["vec_id"], np.array(values, float)))
    links = []
    for members in groups.values():
        unit = np.array([v / np.linalg.norm(v) for _, v in members])
        for a, b in zip(*np.nonzero(np.triu(unit @ unit.T >= 0.98, 1)), strict=True):
            links.append((members[a][0], members[b][0]))
    component = _union(nodes, links)
    found = _rows(queries.near_duplicate_embeddings(spark, folder), "vec_id")
    assert set(found) == set(nodes)
    for i, r in found.items():
        assert r["n_links"] == sum(i in link for link in links)
        assert (r["component_id"], r["kept"]) == (component[i], component[i] == i)


def test_languages(spark, folder, docs, texts):
    found = _rows(queries.document_languages(spark, folder))
    assert set(found) == set(docs)
    known = {r["lang"] for r in docs.values() if r["lang"]}
    right = total = 0
    for i, r in found.items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert 0 <= r["score"] <= 1
        lettered = any(c.isalpha() for c in texts[i])
        assert r["lang_pred"] in known if lettered else r["lang_pred"] == "und"
        if r["held_out"] and docs[i]["lang"] and len(texts[i]) > 100:
            total, right = total + 1, right + (r["lang_pred"] == docs[i]["lang"])
    assert right > 0.9 * total > 0


def test_exact_duplicates(spark, folder, texts):
    groups = defaultdict(list)
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", text) for i, text in texts.items()}
    for i, text in plain.items():
        groups[text].append(i)
    for i, r in _rows(queries.exact_duplicate_documents(spark, folder)).items():
        same = groups[plain[i]]
        assert tuple(r) == (i, min(same), len(same), min(same) == i, _sha256(plain[i]))


def test_personal_data(spark, folder, texts):
    found = _rows(queries.personal_data_spans(spark, folder))
    assert set(found) == set(texts)
    for i, r in found.items():
        base = _plain_spans(texts[i])
        listed = [f"{kind}:{start}:{end}" for kind, start, end in base]
        assert [r[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [
            sum(k == kind for k, *_ in base) for kind in ("email", "ip", "card", "phone")
        ]
        assert r["base_sha256"] == _sha256(",".join(listed))
        assert set(listed) <= set(r["spans"].split(",")) | {""}


def test_archives(spark, folder):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    first = {}
    for i, payload in sorted(pages.items()):
        first.setdefault(payload, i)
    found = _rows(queries.archived_pages(spark, folder), "page_id")
    assert set(found) == set(pages)
    for i, r in found.items():
        digest = base64.b32encode(hashlib.sha1(pages[i]).digest()).decode()
        again = first[pages[i]] != i
        assert tuple(r) == (i, len(pages[i]), digest, "revisit" if again else "response", first[pages[i]] if again else None)


def test_secrets(spark, folder, texts):
    found = _rows(queries.secret_spans(spark, folder))
    assert set(found) == set(texts)
    for i, r in found.items():
        base = plain_secrets(texts[i])
        listed = [f"{kind}:{start}:{end}" for start, kind, end in base]
        assert [r[f"n_{kind}"] for kind in ("assign", "access", "hex")] == [
            sum(k == kind for _, k, _ in base) for kind in ("assign", "access", "hex")
        ]
        assert r["base_sha256"] == _sha256(",".join(listed))
        assert set(listed) <= set(r["spans"].split(",")) | {""}


def test_token_digests(spark, folder, ids):
    library = Tokenizer.from_file(bpe.default_tokenizer())
    for i, r in _rows(queries.token_digests(spark, folder)).items():
        decoded = library.decode(ids[i], skip_special_tokens=False)
        assert tuple(r) == (i, len(ids[i]), _sha256(" ".join(map(str, ids[i]))), _sha256(decoded))


def test_near_duplicate_documents(spark, folder, texts):
    prints = {i: _plain_fingerprint(text) for i, text in texts.items()}
    order = sorted(prints)
    links = [(a, b) for a in order for b in order if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    component = _union(order, links)
    found = _rows(queries.near_duplicate_documents(spark, folder))
    assert {i: tuple(r) for i, r in found.items()} == {i: (i, f"{prints[i]:016x}", component[i]) for i in order}


def test_repeated_passages(spark, folder, texts):
    found = _rows(queries.documents_without_repeated_passages(spark, folder))
    assert set(found) == set(texts)
    lines = lambda text: {x for x in text.split("\n") if x.strip()}
    left = set().union(*(lines(r["text"] or "") for r in found.values()))
    assert left == set().union(*map(lines, texts.values()))
    for i, r in found.items():
        assert len(texts[i]) - len(r["text"] or "") == r["removed_chars"]
