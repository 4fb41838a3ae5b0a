"""WARC archives: a parallel writer and a reader that splits compressed files.

Every record is its own gzip member, as the format asks. A reading task gets
a byte range of a file, looks for the bytes that start a gzip member,
decodes the first bytes of each candidate to see whether a record starts
there, and returns the records that start in its range, reading beyond its
end where the last one needs it. So one large archive is read by many tasks.

Pages with equal payloads are stored once; the others are revisit records
that refer to the first.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorcast.sources.storage import shared_root

_MAGIC = b"\x1f\x8b\x08"
_BLOCK = 1 << 16
_READ = 1 << 14
_HELD_BYTES = 8 << 20
SPLIT_BYTES = 32 << 20
# Revisit targets to look up in memory (about 50 MB); beyond that pages are shuffled to them.
BROADCAST_ROWS = 500_000
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record; ids are kept in the record id as a URN."""
    revisit = refers_to is not None
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        f"X-Payload-Length: {len(payload)}",
        "Content-Type: text/html; charset=utf-8",
    ]
    if url is not None:
        # Header lines end at a line break, so one inside an address is escaped.
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    body = b"" if revisit else payload
    head.append(f"Content-Length: {len(body)}")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode("utf-8") + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def _parse(data: bytes) -> dict:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    urn = lambda name: int(value) if (value := fields.get(name, "")[len("<urn:page:") : -1]) else None
    payload = rest[: int(fields["Content-Length"])]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and _digest(payload) != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "page_id": urn("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": urn("WARC-Refers-To"),
        "payload_bytes": int(fields["X-Payload-Length"]),
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Pages whose payload a smaller id has too: ``page_id``, ``sha1`` of the payload, and ``refers_to``.

    ``pages`` has ``page_id`` and ``html``. Payloads below ``min_bytes``
    never refer to others. A page without an id refers to the smallest id
    with its payload, if there is one.
    """
    payload = F.encode("html", "UTF-8")
    sums = pages.select("page_id", F.sha1(payload).alias("sha1"), F.length(payload).alias("size"))
    sums = sums.where(F.col("size") >= min_bytes)
    firsts = sums.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = sums.join(firsts, "sha1").where("refers_to is not null and not page_id <=> refers_to")
    return again.select("page_id", "sha1", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, html_col: str = "html") -> DataFrame:
    """Write one record per row of ``pages`` below ``folder`` and list the files.

    ``pages`` has ``page_id``, ``url`` and the payload; other columns are
    ignored, and a null payload is empty. Rows repeated with their id are all
    written in full or all as revisits. ``folder`` is a URI that every
    executor reaches through pyarrow. Each task writes a file of its own
    name and closes it before listing it, so files of failed attempts are
    never read. Returns ``path``, ``bytes`` and ``records``.
    """
    rows = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col(html_col), F.lit("")).alias("html")
    )
    again = revisits(rows, min_bytes).withColumnsRenamed({"page_id": "again_id", "sha1": "again_sha1"}).checkpoint()
    few = again.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    # An id may be repeated with another payload, which is then a record of its own.
    same = F.col("page_id").eqNullSafe(F.col("again_id")) & (F.sha1(F.encode("html", "UTF-8")) == F.col("again_sha1"))
    rows = rows.join(F.broadcast(again) if few else again, same, "left").select("page_id", "url", "html", "refers_to")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        path = f"{root}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        out, size, records = None, 0, 0
        for batch in batches:
            out = out or store.open_output_stream(path, compression=None)
            refers = batch["refers_to"].astype(object).where(batch["refers_to"].notna(), None)
            ids = batch["page_id"].astype(object).where(batch["page_id"].notna(), None)
            for page_id, url, html, first in zip(ids, batch["url"], batch["html"], refers, strict=True):
                record = _record(None if page_id is None else int(page_id), url, html.encode("utf-8"), None if first is None else int(first))
                out.write(record)
                size, records = size + len(record), records + 1
        if out:
            out.close()
            yield pd.DataFrame({"path": [path], "bytes": [size], "records": [records]})

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    return rows.mapInPandas(write, "path string, bytes long, records long")


def _starts_record(data: bytes) -> bool:
    """Whether a gzip member that starts with these bytes holds a WARC record."""
    try:
        return zlib.decompressobj(31).decompress(data, 16).startswith(b"WARC/")
    except zlib.error:
        return False


def _read(file, at: int, count: int) -> bytes:
    file.seek(at)
    return file.read(count)


def _next_record(file, at: int, end: int) -> int | None:
    """Where the first record at or after ``at`` and before ``end`` starts."""
    while at < end:
        # Neighbouring blocks share two bytes, so none can cut the magic bytes apart.
        data = _read(file, at, _BLOCK)
        for match in re.finditer(re.escape(_MAGIC), data):
            candidate = at + match.start()
            if candidate < end and _starts_record(_read(file, candidate, 512)):
                return candidate
        if len(data) < _BLOCK:
            break
        at += _BLOCK - len(_MAGIC) + 1
    return None


def _records(file, start: int, end: int) -> Iterator[bytes]:
    """The decoded records whose first byte lies from ``start`` up to ``end``."""
    at = _next_record(file, start, end)
    while at is not None:
        member, decoded = zlib.decompressobj(31), []
        file.seek(at)
        while not member.eof:
            block = file.read(_READ)
            if not block:
                raise ValueError("archive ends inside a record")
            decoded.append(member.decompress(block))
            at += len(block)
        yield b"".join(decoded)
        at = _next_record(file, at - len(member.unused_data), end)


def read_archives(files: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read every record of the listed archives; see ``RECORDS`` for the columns.

    ``files`` has ``path`` and ``bytes``, as ``write_archives`` returns them.
    Revisit records have no payload of their own, but carry the length and
    digest of the full one. A damaged record stops the job.
    """
    splits = files.select(
        "path", "bytes", F.explode(F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes))).alias("start")
    )
    tasks = max(1, int(splits.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        names = [part.split()[0] for part in RECORDS.split(", ")]
        for batch in batches:
            for path, size, start in zip(batch["path"], batch["bytes"], batch["start"], strict=True):
                rows, held = [], 0
                with store.open_input_file(path) as file:
                    for data in _records(file, start, min(start + split_bytes, size)):
                        rows.append(_parse(data))
                        held += len(data)
                        if held > _HELD_BYTES:
                            yield _frame(rows, names)
                            rows, held = [], 0
                if rows:
                    yield _frame(rows, names)

    return splits.repartition(tasks, "path", "start").mapInPandas(read, RECORDS)


def _frame(rows: list[dict], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64"})


def archive_round_trip(pages: DataFrame, min_bytes: int = 0, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Write pages to new archives in the session's shared folder and read them back."""
    spark: SparkSession = pages.sparkSession
    root = shared_root(spark)
    folder = f"{root if '://' in root or root.startswith('file:') else 'file://' + root}/warc-{uuid.uuid4().hex}"
    files = write_archives(pages, folder, min_bytes).checkpoint()
    return read_archives(files, folder, split_bytes)
