"""Personal data spans against plain regular expressions. All values are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from tremorcast.llm import pii
from tremorcast.llm.pii import find_personal_data, sanitised

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and _luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((kind, m.start(), m.end()))
    return out


def test_spans_equal_plain_patterns(spark):
    rng = random.Random(8)
    parts = [
        "4111 1111 1111 1111", "4111-1111-1111-1112", "5500000000000004", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "001.02.3.255",
        "+49 (30) 123-4567", "+1", "+12345678)", "a@b.c", "x.y+z@mail-1.example.org", "a@b.c+d@e.f", "@", "a@b", "..", " ", "é", "🎉",
        "12", "-", "+", "word", "\n", "a@@b.cc", "6011 0009 9013 9424 0000",
    ]
    texts = [None, "", "x" * 30_000, "1" * 5000, "1 " * 3000, "+1 (" * 2000, "a@b.co " * 700, "a." * 5000 + "@", "1." * 4000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(600)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    for r in find_personal_data(docs).collect():
        got = [(s["kind"], s["start"], s["end"]) for s in r["spans"]]
        assert got == _plain_spans(texts[r["doc_id"]] or ""), texts[r["doc_id"]]
        assert all((texts[r["doc_id"]])[s["start"] : s["end"]] == s["value"] for s in r["spans"])
    assert find_personal_data(docs.limit(0)).count() == 0


def test_words_that_give_a_value_away_are_found_near_it(spark):
    common = ["please", "write", "today", "again", "soon"]
    rows = [(i, f"{common[i % 5]} reach Zanderhoven under zan@mail.example {common[(i + 2) % 5]} {i}") for i in range(8)]
    rows += [(100 + i, f"{common[i % 5]} reach us {common[(i * 3) % 5]} and others {i}") for i in range(400)]
    rows += [(900 + i, "copied text with Quirrel and one@mail.example inside") for i in range(20)]
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    found = find_personal_data(docs)
    spans = F.array_sort(F.transform(F.concat("spans", "term_spans"), lambda s: F.struct(s["start"], s["end"], s["kind"])))
    got = {r[0]: r[1:] for r in found.withColumn("s", spans).select("doc_id", sanitised(F.col("text"), F.col("s")), "term_spans").collect()}
    texts = dict(rows)
    for i in range(8):
        text, terms = got[i]
        assert "Zanderhoven" not in text and "zan@" not in text and "[EMAIL]" in text and common[i % 5] in text
        assert {texts[i][t["start"] : t["end"]].lower() for t in terms} == {t["value"] for t in terms}
    assert all(got[i][0] == texts[i] for i in texts if 100 <= i < 900)
    assert got[900][0] == "copied text with Quirrel and [EMAIL] inside"


def test_revealing_words_go_everywhere_in_texts_with_the_value(spark):
    far = "nothing else to say in this letter " * 4
    signature = "with kind regards from the northern office of Zanderhoven, reached under zan@mail.example"
    rows = [(i, f"Zanderhoven wrote {i} {far}{signature}") for i in range(8)]
    rows += [(100 + i, f"{far} with kind regards from the northern office, reached under {i}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in find_personal_data(docs).collect()}
    for i in range(8):
        text = rows[i][1]
        places = [m.start() for m in re.finditer("Zanderhoven", text)]
        assert len(places) == 2 and {t["start"] for t in got[i]["term_spans"] if t["value"] == "zanderhoven"} == set(places)
        assert all(text[t["start"] : t["end"]].lower() == t["value"] for t in got[i]["term_spans"])
        assert not any(t["value"] in ("northern", "letter") for t in got[i]["term_spans"])
    assert not any(got[i]["term_spans"] for i in range(100, 500))


def test_a_name_is_masked_although_every_address_occurs_once(spark):
    common = ["please", "write", "today", "again", "soon"]
    rows = [(i, f"{common[i % 5]} ask Zanderhoven {common[i % 4]} under desk{i * 7}@zander.example {i}") for i in range(9)]
    rows += [(100 + i, f"{common[i % 5]} ask under {common[(i * 3) % 5]} someone{i}@mail{i}.example {i}") for i in range(300)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for r in found:
        assert [t["value"] for t in r["term_spans"]] == (["zanderhoven"] if r["doc_id"] < 100 else [])


def test_overlapping_spans_hide_all_their_characters(spark):
    text = "call +1 4111 1111 1111 1111 now, 1.2.3.4"
    spans = [(5, 20, "phone"), (8, 27, "card"), (9, 12, "ip"), (33, 40, "ip")]
    frame = spark.createDataFrame([(text, spans), (text, [])], "text string, spans array<struct<start:long,end:long,kind:string>>")
    assert [r[0] for r in frame.select(sanitised(F.col("text"), F.col("spans"))).collect()] == ["call [PHONE][CARD] now, [IP]", text]


def test_only_keys_and_single_values_are_looked_up_in_memory(spark, monkeypatch):
    looked_up, small = [], pii._small
    monkeypatch.setattr(pii, "_small", lambda rows, *most: looked_up.append(rows.dtypes) or small(rows, *most))
    rows = [(i, f"ask Zanderhoven under zan@mail.example {i}") for i in range(5)] + [(10 + i, f"ask {i}") for i in range(100)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(len(r["term_spans"]) for r in found) >= 5
    assert {kind for columns in looked_up for _, kind in columns} <= {"bigint", "double", "string"}


def test_results_are_the_same_when_nothing_fits_in_memory(spark, monkeypatch):
    rows = [(i, f"ask Zanderhoven under zan@mail.example {i % 6}") for i in range(9)] + [(10 + i, f"ask {i}") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = sorted(find_personal_data(docs).collect(), key=lambda r: r["doc_id"])
    monkeypatch.setattr(pii, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(pii, "BROADCAST_VALUES", 0)
    assert sorted(find_personal_data(docs).collect(), key=lambda r: r["doc_id"]) == expected
