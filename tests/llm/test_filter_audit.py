"""The tensor sums against filters that run one after the other over plain lists."""

import random
import re
from collections import defaultdict
from itertools import permutations

from tremorcast.llm import filter_audit, queries


def _brute_force(docs, labels):
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, harmful in labels if harmful == 1}
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(first.get(text or "", i), i)
    parts = defaultdict(list)
    for i, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < i,
        }
        parts[part or ""].append((i, {f for f in fails if fails[f]}))
    rows = {}
    for part, members in parts.items():
        shares = defaultdict(int)
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone = [m for m in left if f in m[1]]
                left = [m for m in left if f not in m[1]]
                failing = sum(f in m[1] for m in members)
                shares[f] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), sum(m[1] == {f} for m in members),
                    sum(m[0] in good for m in gone), sum(m[0] in toxic for m in gone),
                ]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shares[order[step - 1]])
    return rows


def _check(found, docs, labels):
    want = _brute_force(docs, labels)
    got = {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in found.collect()}
    assert got == want


def test_every_order_equals_running_the_filters(spark):
    rng = random.Random(1)
    words = ["alpha", "beta", "Gamma", "DELTA", "#", "50%", "ein", "zwei", "x\x0by", "é"]
    docs = [(1, None, None), (2, "", "a"), (3, " \n", "a"), (4, "A", ""), (5, None, "a")]
    for i in range(6, 90):
        text = " ".join(rng.choices(words, k=rng.choice([3, 199, 200, 260]))) if rng.random() < 0.5 else None
        text = text or " ".join(f"w{rng.randint(0, 150 if i % 2 else 9999)}" for _ in range(rng.choice([199, 200, 300])))
        docs.append((i, text if i % 5 else docs[rng.randrange(len(docs))][1], rng.choice(["a", "b", None])))
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 90, 2)]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, source string, A int, part string")
    marks = spark.createDataFrame([*labels, (None, 1, 1)], "doc_id long, quality int, toxic int")
    failures = filter_audit.filter_failures(table)
    _check(filter_audit.audit_filters(failures, marks), docs, labels)
    assert filter_audit.audit_filters(failures.limit(0), marks).count() == 0


def test_repeated_rows_and_null_ids(spark):
    rows = [(7, "same", "a"), (7, "same", "a"), (9, "same", "a"), (None, "same", "a"), (None, "own", "a"), (None, "own", "a")]
    found = filter_audit.filter_failures(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted((str(r["doc_id"]), r["E"]) for r in found.collect()) == [
        ("7", False), ("7", False), ("9", True), ("None", False), ("None", False), ("None", True)
    ]


def test_the_job_covers_every_source(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()]
    labels = [tuple(r) for r in spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality", "toxic").collect()]
    _check(queries.filter_interactions(spark, folder), docs, labels)
