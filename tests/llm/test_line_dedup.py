"""Repeated passages against the texts they were planted in."""

import random

from tremorcast.llm.line_dedup import line_chunks, remove_repeated_passages


def test_repeated_passages_stay_only_where_they_occur_first(spark):
    rng = random.Random(7)
    line = lambda: " ".join("".join(rng.choices("abcdeé", k=6)) for _ in range(8))
    passage = [line() for _ in range(30)]
    rows, own = [], {}
    for i in range(40):
        before, after = [line() for _ in range(rng.randint(0, 9))], [line() for _ in range(rng.randint(0, 9))]
        own[i] = before + after
        rows.append((i, "\n".join([*before, *(passage if i % 2 else []), *after])))
    odd = [(100, None), (101, ""), (102, "\n\n\n"), (103, "\n\n\n"), (104, "one line"), (105, "one line"), (None, rows[1][1]), (1, rows[1][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows + odd], "doc_id long, text string, spans int")
    result = remove_repeated_passages(docs).collect()
    assert len(result) == len(rows) + len(odd)
    got = {r["doc_id"]: r for r in result}
    texts = dict(rows + odd)
    for i in range(40):
        lines = got[i]["text"].split("\n")
        left = [x for x in lines if x in passage]
        assert [x for x in lines if x in own[i]] == own[i]
        if i == 1:
            assert got[i]["text"] == texts[i]
        elif i % 2:
            assert len(left) < 15 and got[i]["removed_chars"] == len(texts[i]) - len(got[i]["text"])
    assert all(got[i]["text"] == texts[i] for i in range(100, 106))
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def _brute_force(texts):
    """Each text without the lines of runs of over 50 words that stood earlier, line by line."""
    split = [text.split("\n") for text in texts]
    size = lambda lines: sum(len(x.split()) for x in lines)
    runs = [(i, a, b) for i, lines in enumerate(split) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1)]
    runs = [(i, a, b) for i, a, b in runs if split[i][a].strip() and split[i][b - 1].strip() and size(split[i][a:b]) > 50]
    first, gone = {}, set()
    for i, a, b in sorted(runs):
        earlier = first.setdefault("\n".join(split[i][a:b]), (i, a, b))
        if earlier != (i, a, b) and not (earlier[0] == i and a < earlier[2]):
            gone.update((i, k) for k in range(a, b))
    return [[x for k, x in enumerate(lines) if (i, k) not in gone] for i, lines in enumerate(split)]


def test_exactly_the_repeated_runs_of_over_50_words_go(spark):
    rng = random.Random(3)
    line = lambda: " ".join("".join(rng.choices("abcde", k=6)) for _ in range(rng.choice([0, 1, 5, 9, 20, 49, 50, 51, 70])))
    pool = [[line() for _ in range(rng.randint(1, 9))] for _ in range(25)]
    texts = ["\n".join(x for _ in range(rng.randint(1, 4)) for x in [*rng.choice(pool), line()]) for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in remove_repeated_passages(docs).collect()}
    want = _brute_force(texts)
    assert sum(map(len, want)) < 0.8 * sum(len(t.split("\n")) for t in texts)
    for i, lines in enumerate(want):
        assert [x for x in got[i].split("\n") if x.strip()] == [x for x in lines if x.strip()]


def test_short_lines_of_code_and_lists_stay(spark):
    first = "def root(r):\n    if r < 0:\n        return None\n    return r ** 0.5\n"
    second = "def inverse(r):\n    if r < 0:\n        return None\n    return 1 / (r + 1)\n"
    rows = [(1, first), (2, second), (3, "- bread\n- milk\n- tea"), (4, "- bread\n- milk\n- tea")]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"], r["text"]) for r in got.collect()) == rows


def test_chunks_lie_in_their_text_and_do_not_depend_on_its_position():
    rng = random.Random(1)
    lines = [f"line {rng.random()} " + "word " * rng.randint(0, 30) for _ in range(60)]
    text = "\n".join(lines)
    shifted = "new\nstart\n" + text
    assert {c[0] for c in line_chunks(text)} <= {c[0] for c in line_chunks(shifted)}
    spans = [(start, end) for _, start, end in line_chunks(text)]
    assert all(a < b for a, b in spans) and spans == sorted(spans) and spans[-1][1] <= len(text)


def test_short_passages_go_whole_from_otherwise_different_texts(spark):
    rng = random.Random(5)
    line = lambda words: " ".join("".join(rng.choices("abcde", k=6)) for _ in range(words))
    passages = [[line(60)], [line(30), line(30)], [line(9), "", line(70), line(9)]] * 10
    passages = [[x and f"{i} {x}" for x in p] for i, p in enumerate(passages)]
    own = {i: ([line(9)], [line(9)]) for i in range(60)}
    rows = [(i, "\n".join([*own[i][0], *passages[i % 30], *own[i][1]])) for i in range(60)]
    rows += [(100, "\n".join(["again"] * 120)), (101, passages[0][0])]
    got = {r["doc_id"]: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i]["text"] == rows[i][1] for i in range(30))
    assert all(got[i]["text"] == "\n".join(own[i][0] + own[i][1]) for i in range(30, 60))
    assert got[100]["text"].split() == ["again"] * 51 and got[101]["text"] == ""
