"""How the tokens of two vocabularies line up, and how usual each pairing is.

Both vocabularies cut a text's bytes into tokens; two tokens are linked
where their bytes overlap. A pair of ids counts once for every document that
links it, over the whole corpus, and each document learns the counts of its
own pairs.

A document's pairs are far more numerous than its words, so they never
travel one by one. Each task sorts the pairs of a block of documents and
keeps them, compressed. Only a run of (pair, documents in this block) per
bucket of ids is shuffled. A bucket's runs are merged with a heap; as they
are sorted by the first vocabulary's id, an id's most frequent partner is
known as soon as its pairs have passed. The totals then go back to the
blocks, run by run, and each block adds them up for its documents.
"""

from __future__ import annotations

import hashlib
import heapq
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tremorcast.llm.bpe import Recent, byte_characters
from tremorcast.llm.rows import texts_by_id
from tremorcast.sources.storage import shared_root

# A pair is one number: the first id, its last bits leading, then the second id. So a bucket is a range of pairs.
_ID_BITS, _BUCKET_BITS = 18, 8
# An entry of a run is a pair followed by a number of documents.
_COUNT_BITS = 63 - 2 * _ID_BITS
_COUNT = (1 << _COUNT_BITS) - 1
# Bounds of a block, which one task holds in memory (about 200 MB), and of the runs merged at a time.
BLOCK_DOCS, BLOCK_LINKS = 1 << 16, 4_000_000
MERGED_RUNS = 256

# Neither vocabulary has a token that goes on from another character to a space.
_CHUNKS = re.compile(r" (?:[^ ]+|(?<=\s) )*")
_MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def _leading(first_id: int) -> int:
    """The first vocabulary's share of a pair."""
    rest = _ID_BITS - _BUCKET_BITS
    last = first_id & ((1 << _BUCKET_BITS) - 1)
    return (last << rest | first_id >> _BUCKET_BITS) << _ID_BITS


def _first_id(pair: np.ndarray) -> np.ndarray:
    """The reverse of ``_leading``."""
    code, rest = pair >> _ID_BITS, _ID_BITS - _BUCKET_BITS
    return (code & ((1 << rest) - 1)) << _BUCKET_BITS | code >> rest


def _packed(numbers: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(numbers.tobytes())


def _unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


class TokenAligner:
    """Lines up a byte-level vocabulary (A) with a sentencepiece model (B) on whole texts."""

    def __init__(self, byte_path: str, piece_path: str):
        self._a, self._b = Tokenizer.from_file(byte_path), SentencePieceProcessor(model_file=piece_path)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        value = {character: byte for byte, character in enumerate(byte_characters())}
        names = map(self._a.id_to_token, range(self._a.get_vocab_size()))
        self._a_bytes = [bytes(value.get(c, 0) for c in name or "") for name in names]
        pieces = [(i, self._b.id_to_piece(i)) for i in range(self._b.get_piece_size())]
        self._b_bytes = [
            bytes.fromhex(piece[3:5]) if self._b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in pieces
        ]
        if max(len(self._a_bytes), len(self._b_bytes)) > 1 << _ID_BITS:
            raise ValueError(f"vocabularies may have at most {1 << _ID_BITS} tokens")
        self._space = self._b.piece_to_id("▁")
        self._chunks = Recent(self._align_chunk)

    def _align_chunk(self, chunk: str) -> tuple[str, int, int, int, bytes] | None:
        """Groups as text, tokens of A and B, number of groups, links; nothing if a vocabulary changes the text."""
        a = self._a.encode(chunk, add_special_tokens=False).ids
        # The model adds the leading space itself, except to an empty text.
        b = self._b.encode(chunk[1:]) or [self._space]
        a_bytes, b_bytes = [self._a_bytes[i] for i in a], [self._b_bytes[i] for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == chunk.encode():
            return None
        groups, links = [], array("q")
        i = j = i_start = j_start = a_end = b_end = 0
        while i < len(a):
            links.append(_leading(a[i]) | b[j])
            a_next, b_next = a_end + len(a_bytes[i]), b_end + len(b_bytes[j])
            if a_next <= b_next:
                i, a_end = i + 1, a_next
            if b_next <= a_next:
                j, b_end = j + 1, b_next
            if a_next == b_next:
                groups.append(",".join(map(str, a[i_start:i])) + "|" + ",".join(map(str, b[j_start:j])))
                i_start, j_start = i, j
        return ";".join(groups), len(a), len(b), len(groups), links.tobytes()

    def align(self, text: str) -> tuple[int, int, int, str, np.ndarray]:
        """Tokens of A, tokens of B, groups, the groups' SHA-256 and all links of a text."""
        parts = list(map(self._chunks.__getitem__, _CHUNKS.findall(" " + text))) if text else [None]
        if None in parts:
            return 0, 0, 0, "", np.zeros(0, np.int64)
        groups, a, b, n, links = zip(*parts, strict=True)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        return sum(a), sum(b), sum(n), digest, np.frombuffer(b"".join(links), np.int64)


@lru_cache(maxsize=2)
def aligner(byte_path: str, piece_path: str) -> TokenAligner:
    """The aligner of two vocabulary files, loaded once per process."""
    return TokenAligner(byte_path, piece_path)


def _pairs_of_block(links: list[np.ndarray]) -> dict:
    """The pairs of a block's documents, and one run per bucket of how many documents have each pair."""
    owners = np.repeat(np.arange(len(links)), [len(x) for x in links])
    held, times = np.unique(np.concatenate(links) << _COUNT_BITS | owners, return_counts=True)
    pairs, sizes = np.unique(held >> _COUNT_BITS, return_counts=True)
    bounds = np.searchsorted(pairs, np.arange(1, 1 << _BUCKET_BITS) << (2 * _ID_BITS - _BUCKET_BITS))
    runs = np.split(pairs << _COUNT_BITS | sizes, bounds)
    return {
        "sizes": _packed(sizes.astype(np.uint32)),
        "owners": _packed((held & _COUNT).astype(np.uint16)),
        "times": _packed(times.astype(np.uint32)),
        "runs": [{"bucket": i, "run": _packed(run)} for i, run in enumerate(runs) if len(run)],
    }


def _blocks(rows: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Aligned documents in blocks, each with its pairs and runs."""
    doc = pa.struct(
        [("doc_id", to_arrow_type(rows.schema["doc_id"].dataType)), *((m, pa.int64()) for m in _MEASURES), ("groups_sha256", pa.string())]
    )
    run_type = pa.struct([("bucket", pa.int32()), ("run", pa.binary())])
    schema = pa.schema(
        [("block", pa.int64()), ("docs", pa.list_(doc)), *((c, pa.binary()) for c in ("sizes", "owners", "times")), ("runs", pa.list_(run_type))]
    )

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray]]:
        align = aligner(byte_path, piece_path).align
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                a, b, groups, digest, links = align(text)
                measures = {"n_a": a, "n_b": b, "n_groups": groups, "n_links": len(links)}
                yield {"doc_id": doc_id, **measures, "groups_sha256": digest}, links

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 33)
        docs, links, held = [], [], 0
        for doc, found in chain(aligned(batches), [(None, None)]):
            if docs and (doc is None or len(docs) == BLOCK_DOCS or held + len(found) > BLOCK_LINKS):
                block = {"block": next(numbers), "docs": docs, **_pairs_of_block(links)}
                yield pa.RecordBatch.from_pylist([block], schema)
                docs, links, held = [], [], 0
            if doc is not None:
                docs.append(doc)
                links.append(found)
                held += len(found)

    return rows.mapInArrow(run, from_arrow_schema(schema))


def _merged(runs: list[bytes]) -> Iterator[tuple[int, int]]:
    """Every pair of some runs with its number of documents, in order."""

    def entries(run: bytes) -> Iterator[int]:
        numbers = _unpacked(run)
        return chain.from_iterable(numbers[i : i + 4096].tolist() for i in range(0, len(numbers), 4096))

    pair, total = None, 0
    for entry in heapq.merge(*map(entries, runs)):
        if entry >> _COUNT_BITS != pair:
            if total:
                yield pair, total
            pair, total = entry >> _COUNT_BITS, 0
        total += entry & _COUNT
    if total:
        yield pair, total


def _merge_runs(runs: pa.Table) -> pa.Table:
    """One run in place of several."""
    merged = array("q")
    for pair, total in _merged(runs.column("run").to_pylist()):
        # A number too large for one entry takes several, which add up again.
        while total:
            part = min(total, _COUNT)
            merged.append(pair << _COUNT_BITS | part)
            total -= part
    return pa.table({"bucket": runs.column("bucket")[:1], "part": runs.column("part")[:1], "run": [_packed(np.array(merged))]})


def _bucket_totals(runs: pa.Table) -> pa.Table:
    """All pairs of a bucket, the documents of each, and whether the first id has no more frequent partner."""
    pairs, totals, best = array("q"), array("q"), array("b")
    for _, partners in groupby(_merged(runs.column("run").to_pylist()), lambda found: found[0] >> _ID_BITS):
        partners = list(partners)
        most = max(map(itemgetter(1), partners))
        for pair, total in partners:
            pairs.append(pair)
            totals.append(total)
            best.append(total == most)
    columns = {"pairs": pairs, "totals": totals, "best": best}
    return pa.table({"bucket": runs.column("bucket")[:1], **{name: [_packed(np.array(c))] for name, c in columns.items()}})


def _answer_runs(runs: pa.Table, totals: pa.Table) -> pa.Table:
    """The totals of every run's pairs, in the order of the run."""
    pairs, numbers = _unpacked(totals.column("pairs")[0].as_py()), _unpacked(totals.column("totals")[0].as_py())
    best = _unpacked(totals.column("best")[0].as_py(), np.int8)
    places = [np.searchsorted(pairs, _unpacked(run) >> _COUNT_BITS) for run in runs.column("run").to_pylist()]
    answers = [pa.array([_packed(column[i]) for i in places], pa.binary()) for column in (numbers, best)]
    return pa.table([runs.column("block"), runs.column("bucket"), *answers], ["block", "bucket", "totals", "best"])


def _scored_documents(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """The documents of a block with the totals of their pairs added up."""
    docs = blocks.column("docs").combine_chunks().flatten()
    sums = np.zeros((2, len(docs)), np.int64)
    if answers.num_rows:
        answers = answers.sort_by("bucket")
        sizes, owners, times = (
            _unpacked(blocks.column(name)[0].as_py(), kind)
            for name, kind in {"sizes": np.uint32, "owners": np.uint16, "times": np.uint32}.items()
        )
        for row, (name, kind) in enumerate({"best": np.int8, "totals": np.int64}.items()):
            values = np.concatenate([_unpacked(x, kind) for x in answers.column(name).to_pylist()]).astype(np.int64)
            np.add.at(sums[row], owners, np.repeat(values, sizes) * times)
    columns = dict(zip([field.name for field in docs.type], docs.flatten(), strict=True))
    return pa.table({**columns, "n_best": sums[0], "count_sum": sums[1]})


class Alignment:
    """The aligned blocks of a corpus and the totals of its pairs."""

    def __init__(self, docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text"):
        """Align all texts; the blocks are written to the shared folder, where later steps read them."""
        spark = docs.sparkSession
        folder = f"{shared_root(spark)}/alignment-{uuid.uuid4().hex}"
        blocks = _blocks(texts_by_id(docs, id_col, text_col), byte_path, piece_path)
        blocks.write.parquet(folder)
        self.blocks = spark.read.schema(blocks.schema).parquet(folder)
        self._parts = 1 + self.blocks.count() // MERGED_RUNS
        part = F.pmod(F.xxhash64("block"), F.lit(self._parts)).cast("int")
        runs = self.blocks.select("block", F.explode("runs").alias("found"))
        self._runs = runs.select("block", "found.bucket", part.alias("part"), "found.run")
        merged, parts = self._runs.drop("block"), self._parts
        while parts > 1:
            merged = merged.groupBy("bucket", "part").applyInArrow(_merge_runs, "bucket int, part int, run binary")
            parts = 1 + parts // MERGED_RUNS if parts > MERGED_RUNS else 1
            merged = merged.withColumn("part", F.pmod("part", F.lit(parts)))
        totals = merged.groupBy("bucket").applyInArrow(_bucket_totals, "bucket int, pairs binary, totals binary, best binary")
        self._totals = totals.checkpoint()

    def pair_counts(self) -> DataFrame:
        """``a_id``, ``b_id``, ``documents`` that link them, and ``best``: no other B id is linked to A's more often."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in chain.from_iterable(batch.to_pylist() for batch in batches):
                pairs = _unpacked(row["pairs"])
                best = _unpacked(row["best"], np.int8).astype(bool)
                columns = [_first_id(pairs), pairs & ((1 << _ID_BITS) - 1), _unpacked(row["totals"]), best]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["a_id", "b_id", "documents", "best"])

        return self._totals.mapInArrow(run, "a_id long, b_id long, documents long, best boolean")

    def documents(self) -> DataFrame:
        """One row per input row, with the columns that ``align_tokens`` describes."""
        parts = F.explode(F.sequence(F.lit(0), F.lit(self._parts - 1))).alias("part")
        totals = self._totals.select("*", parts).groupBy("bucket", "part")
        answers = self._runs.groupBy("bucket", "part").cogroup(totals)
        answers = answers.applyInArrow(_answer_runs, "block long, bucket int, totals binary, best binary")
        blocks = self.blocks.drop("runs")
        docs = blocks.schema["docs"].dataType.elementType
        schema = docs.add("n_best", "long").add("count_sum", "long")
        return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_scored_documents, schema)


def align_tokens(
    docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Line up the tokens that two vocabularies make of every text.

    One row per input row: ``doc_id``; ``n_a`` and ``n_b``, the tokens of
    either vocabulary; ``n_groups``, the stretches between places where both
    end a token; ``n_links``, the pairs of overlapping tokens; ``n_best``,
    links whose pair is the most frequent one of its A id in the corpus, ties
    included; ``count_sum``, how many documents have each link's pair, summed
    over the links; and ``groups_sha256``, the digest of the groups written
    as ``a1,a2|b1;a3|b2,b3``.

    Texts that are null or empty, or that a vocabulary changes, have no
    tokens: their numbers are 0 and the digest is ``''``. Repeated rows count
    as documents of their own; null ids pass through; other columns are
    ignored; an empty table gives an empty result.
    """
    return Alignment(docs, byte_path, piece_path, id_col, text_col).documents()
