"""Archives written, split anywhere and read back."""

import base64
import gzip
import hashlib
import random

import pytest
from pyarrow import fs

from tremorcast.llm import warc


def _pages():
    rng = random.Random(6)
    rows = [(i, f"http://a.example/{i}?q=%20x", "".join(rng.choices("<p>abcé \n", k=rng.randint(0, 3000)))) for i in range(150)]
    rows += [(200 + i, "http://b.example", "same page") for i in range(30)]
    rows += [(300, None, None), (301, "", ""), (302, "x\r\ny", "WARC/1.1\r\n\r\n"), (None, "http://n", "same page"), (5, *rows[5][1:])]
    return rows + [(303, "http://long", "long " * 400_000)]


@pytest.mark.parametrize("split_bytes", [warc.SPLIT_BYTES, 700])
def test_every_page_comes_back_once(spark, split_bytes):
    rows = _pages()
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, payload int")
    firsts = {}
    for page_id, _, html in rows:
        if page_id is not None:
            firsts[html or ""] = min(firsts.get(html or "", page_id), page_id)
    got = warc.archive_round_trip(pages, split_bytes=split_bytes).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r for r in rows}
    for r in got:
        _, url, html = texts[r["page_id"]]
        data = (html or "").encode()
        first = firsts[html or ""]
        revisit = r["page_id"] != first
        assert (r["record_type"], r["refers_to"]) == (("revisit", first) if revisit else ("response", None))
        assert r["payload_bytes"] == len(data)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r["payload"] == (None if revisit else data)
        assert r["url"] == (url and url.replace("\r", "%0D").replace("\n", "%0A"))
    assert warc.archive_round_trip(pages.limit(0)).count() == 0


@pytest.mark.parametrize("in_memory", [True, False])
def test_a_repeated_id_loses_no_payload(spark, monkeypatch, in_memory):
    if not in_memory:
        monkeypatch.setattr(warc, "BROADCAST_ROWS", 0)
    rows = [(1, "copied"), (7, "copied"), (7, "unique"), (None, "copied"), (None, "own"), (None, "own")]
    pages = spark.createDataFrame([(i, "u", html) for i, html in rows], "page_id long, url string, html string")
    got = warc.archive_round_trip(pages).collect()
    assert sorted((str(r["page_id"]), r["refers_to"], r["payload"]) for r in got if r["payload"]) == [
        ("1", None, b"copied"), ("7", None, b"unique"), ("None", None, b"own"), ("None", None, b"own")
    ]
    assert sorted((str(r["page_id"]), r["refers_to"]) for r in got if not r["payload"]) == [("7", 1), ("None", 1)]


def test_each_file_is_one_plain_gzip_stream_written_once(spark, scratch_dir):
    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in range(40)], "page_id long, url string, html string")
    folder = f"file://{scratch_dir}/archives"
    files = warc.write_archives(pages, folder).checkpoint().collect()
    store, root = fs.FileSystem.from_uri(folder)
    assert {f.path for f in store.get_file_info(fs.FileSelector(root))} == {f["path"] for f in files}
    with_all = b"".join(gzip.open(f["path"]).read() for f in files)
    assert with_all.count(b"WARC/1.1\r\n") == 40 == sum(f["records"] for f in files)
