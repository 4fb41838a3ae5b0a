"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

Merging keeps a word's symbols in a doubly linked list and the mergeable
pairs in a priority queue ordered by merge rank, then position. A merge
relinks its neighbours and queues the two new pairs; queue entries whose
pair has changed meanwhile are skipped when they surface.

Words repeat, so every Python worker keeps the ids of recent ones. These
stores are emptied when full, which bounds their memory on any corpus.
"""

from __future__ import annotations

import copy
import hashlib
import heapq
import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tremorcast.llm.rows import map_texts, texts_by_id

# A merge is one integer: its rank, then the merged symbol; a queue entry adds the position.
_SYMBOL_BITS, _POSITION_BITS = 17, 28
_SYMBOL, _POSITION = (1 << _SYMBOL_BITS) - 1, (1 << _POSITION_BITS) - 1
_STORE_LIMIT = 300_000
_LONGEST_STORED = 48
# str.split() also splits at these four, which the vocabulary treats as symbols.
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def default_tokenizer() -> str:
    """The lower-case word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


class Recent(dict):
    """A bounded mapping that computes missing values and forgets those not asked for lately."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self._compute = compute
        self._older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self._older.get(key)
        if value is None:
            value = self._compute(key)
        if len(key) <= _LONGEST_STORED:
            if len(self) >= _STORE_LIMIT:
                self._older = dict(self)
                self.clear()
            self[key] = value
        return value


def _normalised(text: str) -> str:
    # Lower case is taken letter by letter, so a final capital sigma has no form of its own.
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class BytePairEncoder:
    """Encodes and decodes as the ``tokenizers`` library does with the same file.

    It supports the files' layout for lower-case word vocabularies: NFC and
    lower case first, words found by the file's split pattern, each word's
    last symbol marked by the file's suffix, no decoder (tokens are joined
    by spaces).
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        size = 1 + max([*vocabulary.values(), *special.values()])
        self.tokens = [""] * size
        for token, number in {**vocabulary, **special}.items():
            self.tokens[number] = token
        characters = self.byte_characters = byte_characters()
        self._inner = [vocabulary[c] for c in characters]
        self._last = [vocabulary[c + suffix] for c in characters]
        self._merges = {
            vocabulary[left] << _SYMBOL_BITS | vocabulary[right]: rank << _SYMBOL_BITS | vocabulary[left + right]
            for rank, (left, right) in enumerate(spec["model"]["merges"])
        }
        self._special = {token: np.uint32(number).tobytes() for token, number in special.items()}
        self._special_pattern = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")
        self._word_pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._ids = Recent(self._encode_chunk)

    def with_empty_store(self) -> BytePairEncoder:
        """An encoder that shares everything but the store."""
        fresh = copy.copy(self)
        fresh._ids = Recent(fresh._encode_chunk)
        return fresh

    def merge(self, word: str) -> list[int]:
        """Ids of one normalised word."""
        data = word.encode("utf-8")
        symbols = [self._inner[b] for b in data]
        symbols[-1] = self._last[data[-1]]
        end = len(symbols)
        find, push, pop = self._merges.get, heapq.heappush, heapq.heappop
        queue, left = [], symbols[0]
        for i, right in enumerate(symbols[1:]):
            found = find(left << _SYMBOL_BITS | right)
            if found is not None:
                queue.append(found << _POSITION_BITS | i)
            left = right
        if not queue:
            return symbols
        heapq.heapify(queue)
        following, preceding = list(range(1, end + 1)), list(range(-1, end - 1))
        while queue:
            entry = pop(queue)
            i, found = entry & _POSITION, entry >> _POSITION_BITS
            j = following[i]
            if j == end or symbols[i] < 0 or find(symbols[i] << _SYMBOL_BITS | symbols[j]) != found:
                continue
            merged = symbols[i] = found & _SYMBOL
            symbols[j] = -1
            after, before = following[j], preceding[i]
            following[i] = after
            if after < end:
                preceding[after] = i
                found = find(merged << _SYMBOL_BITS | symbols[after])
                if found is not None:
                    push(queue, found << _POSITION_BITS | i)
            if before >= 0:
                found = find(symbols[before] << _SYMBOL_BITS | merged)
                if found is not None:
                    push(queue, found << _POSITION_BITS | before)
        return [s for s in symbols if s >= 0]

    def _encode_chunk(self, chunk: str) -> bytes:
        if chunk.isascii() and chunk.isalpha():
            words = [chunk.lower()]
        elif "<" in chunk and self._special_pattern.search(chunk):
            parts = self._special_pattern.split(chunk)
            return b"".join(self._special.get(part) or self._encode_chunk(part) for part in parts if part)
        else:
            text = _normalised(chunk)
            words = self._split(text)
            if _normalised(text) != text:
                # Lower case has left marks that would combine anew if the store took these words for raw text.
                return b"".join(map(self._encode_word, words))
        if words == [chunk]:
            return self._encode_word(chunk)
        return b"".join(map(self._ids.__getitem__, words))

    def _encode_word(self, word: str) -> bytes:
        return array("I", self.merge(word)).tobytes()

    def _split(self, text: str) -> list[str]:
        if text.isprintable():
            return self._word_pattern.findall(text)
        # Letters that newer Unicode versions add count as symbols, like private characters.
        known = "".join("\ue000" if unicodedata.category(c) == "Cn" else c for c in text)
        return [text[m.start() : m.end()] for m in self._word_pattern.finditer(known)]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text, as unsigned 32-bit integers."""
        chunks = regex.findall(r"\S+", text) if _SEPARATORS.search(text) else text.split()
        return np.frombuffer(b"".join(map(self._ids.__getitem__, chunks)), dtype=np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' vocabulary strings, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


_loaded = lru_cache(maxsize=2)(BytePairEncoder)


def encoder(path: str) -> BytePairEncoder:
    """The encoder of a vocabulary file, which is loaded once per process, with a store of its own.

    So the store goes with the task that filled it, not with the process.
    """
    return _loaded(path).with_empty_store()


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids and decoded text of every row: ``doc_id``, ``ids``, ``decoded``.

    A null or empty text has no ids and decodes to the empty text. Repeated
    rows and null ids pass through unchanged; other columns are ignored.
    """

    def start() -> Callable[[str], Iterator[tuple]]:
        bpe = encoder(tokenizer)

        def run(text: str) -> Iterator[tuple]:
            ids = bpe.encode(text)
            yield ids, bpe.decode(ids)

        return run

    fields = {"ids": pa.list_(pa.int32()), "decoded": pa.string()}
    return map_texts(texts_by_id(docs, id_col, text_col), fields, start)


def encode_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every row as ``encode`` does, keeping only digests.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by one space) and ``decoded_sha256``. Comparing these tells
    whether two corpora or two vocabularies tokenise alike without moving
    the tokens.
    """

    def start() -> Callable[[str], Iterator[tuple]]:
        bpe = encoder(tokenizer)
        digits = list(map(str, range(len(bpe.tokens))))

        def run(text: str) -> Iterator[tuple]:
            ids = bpe.encode(text)
            shown = " ".join(map(digits.__getitem__, ids.tolist()))
            yield len(ids), _sha256(shown), _sha256(bpe.decode(ids))

        return run

    fields = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
    return map_texts(texts_by_id(docs, id_col, text_col), fields, start)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()
