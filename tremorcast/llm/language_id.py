"""Language identification by the nearest centroid of n-gram vectors.

A text becomes a TF-IDF vector of its letter pairs and triples. Each
language has several centroids, found by clustering a bounded sample of
labelled texts, so different kinds of text each have one nearby. The
prediction is the language of the most similar centroid by cosine. Texts
that are much farther from it than nearly all sampled texts of that language
and a similar length are rejected: they are probably in none of the learned
languages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.llm.rows import few_at_once, release_memory

UNKNOWN = "und"
# N-grams share this many counters.
WIDTH = 8192
# About this many labelled texts of each language are clustered.
SAMPLE_TEXTS = 400
CENTROIDS = 4
# A text is rejected below this share of the similarity that all but FLOOR_QUANTILE of its language's sampled
# texts of similar length reach. Sampled texts are a little nearer to the centroids than others.
REJECT_BELOW = 0.7
FLOOR_QUANTILE = 0.01
# Lengths are told apart by powers of two of the number of n-grams.
_LENGTHS = 20
_SPACE = 32
_FOUND = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    floors: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_counts(text: str | None) -> np.ndarray:
    """Counts of letter pairs and triples; words are apart by one space. All zero without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), dtype=np.uint32)
    is_letter = _letters()[codes]
    if not is_letter.any():
        return np.zeros(WIDTH, dtype=np.float32)
    codes = np.where(is_letter, codes, _SPACE).astype(np.uint32)
    codes = codes[is_letter | np.append(True, is_letter[:-1])]
    codes = np.concatenate([[_SPACE], codes, [_SPACE]]).astype(np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
    shift = np.uint32(32 - WIDTH.bit_length() + 1)
    return np.bincount(np.concatenate([pairs, triples]) >> shift, minlength=WIDTH).astype(np.float32)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * idf
    length = np.linalg.norm(weighted, axis=1, keepdims=True)
    return weighted / np.where(length > 0, length, 1)


def _cluster(vectors: np.ndarray, centroids: int) -> np.ndarray:
    """Centroids of unit vectors by cosine, started from vectors far apart."""
    chosen = [vectors.mean(axis=0)]
    while len(chosen) < min(centroids, len(vectors)):
        chosen.append(vectors[np.argmin((vectors @ np.array(chosen).T).max(axis=1))])
    centres = np.array(chosen)
    for _ in range(12):
        nearest = (vectors @ centres.T).argmax(axis=1)
        means = [vectors[nearest == k].mean(axis=0) if (nearest == k).any() else centres[k] for k in range(len(centres))]
        centres = np.array(means)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def _lengths(counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(counts.sum(axis=1), 1)).astype(int).clip(0, _LENGTHS - 1)


def _floors(texts: list[str], idf: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The similarity that nearly all texts of each length reach; beginnings of the texts stand for short ones."""
    lengths, similar = [], []
    for size in [None, *(1 << k for k in range(1, 12))]:
        counts = np.stack([ngram_counts(text[:size]) for text in texts if size is None or len(text) > size] or [np.zeros(WIDTH, np.float32)])
        counts = counts[counts.any(axis=1)]
        lengths.append(_lengths(counts))
        similar.append((_vectors(counts, idf) @ centres.T).max(axis=1))
    length, similarity = np.concatenate(lengths), np.concatenate(similar)
    present = np.unique(length)
    lowest = [np.quantile(similarity[length == k], FLOOR_QUANTILE) for k in present]
    return np.interp(np.arange(_LENGTHS), present, lowest)


def fit_language_model(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_texts: int = SAMPLE_TEXTS
) -> LanguageModel:
    """Learn the languages of labelled texts.

    N-gram document frequencies cover all rows; centroids come from about
    ``sample_texts`` different texts of each language, or all it has. Rows with a null language or
    text, and texts without a letter, teach nothing.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = pa.schema([("lang", pa.string()), ("gram", pa.int32()), ("texts", pa.int64())])

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        texts = np.zeros(WIDTH, dtype=np.int64)
        for batch in few_at_once(batches):
            for text in batch.column("text").to_pylist():
                texts += ngram_counts(text) > 0
            seen.update(batch.column("lang").to_pylist())
        batch = None
        release_memory()
        grams = np.flatnonzero(texts)
        columns = [[None] * len(grams) + list(seen), [*grams, *[-1] * len(seen)], [*texts[grams], *seen.values()]]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, counts.types)), schema=counts)

    # At most one row per counter and per language.
    counted = rows.mapInArrow(frequencies, "lang string, gram int, texts long").groupBy("lang", "gram").agg(F.sum("texts").alias("texts"))
    found = counted.collect()
    sizes = {r["lang"]: r["texts"] for r in found if r["lang"] is not None}
    if not sizes:
        return LanguageModel(np.zeros(WIDTH, np.float32), [], np.zeros((0, WIDTH), np.float32), np.zeros((0, _LENGTHS)))
    texts = np.zeros(WIDTH)
    for r in found:
        if r["lang"] is None:
            texts[r["gram"]] = r["texts"]
    idf = (np.log((1 + sum(sizes.values())) / (1 + texts)) + 1).astype(np.float32)

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        vectors = _vectors(np.stack([ngram_counts(text) for text in group["text"]]), idf)
        centres = _cluster(vectors, CENTROIDS)
        floors = _floors(group["text"].tolist(), idf, centres)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": list(centres.astype(np.float32)), "floors": [floors] * len(centres)})

    # Equal texts are sampled together, so the share of each language follows from its different texts.
    different = rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()
    steps = 1 << 30
    limits = F.create_map(*[F.lit(x) for lang, n in different for x in (lang, max(1, steps * sample_texts // n))])
    sampled = rows.where((F.pmod(F.xxhash64("text"), F.lit(steps)) < limits[F.col("lang")]))
    sampled = sampled.dropDuplicates(["lang", "text"])
    learned = sampled.groupBy("lang").applyInPandas(cluster, "lang string, centroid array<float>, floors array<double>").collect()
    if not learned:
        return fit_language_model(labelled, text_col, lang_col, 10 * sample_texts)
    learned.sort(key=lambda r: r["lang"])
    return LanguageModel(
        idf, [r["lang"] for r in learned], np.array([r["centroid"] for r in learned], np.float32), np.array([r["floors"] for r in learned])
    )


def language_column(model: LanguageModel, docs: DataFrame, text_col: str = "text") -> Column:
    """A struct of ``lang``, ``score`` and ``rejected`` for each text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for texts in batches:
            parts = [_predict(known, part.column("text").to_pylist()) for part in few_at_once([pa.record_batch([texts], ["text"])])]
            yield pa.concat_arrays(parts) if parts else pa.array([], _FOUND)
        texts = None
        release_memory()

    kind = "lang string, score double, rejected boolean"
    return F.arrow_udf(predict, kind)(F.col(text_col))


def _predict(model: LanguageModel, texts: list[str | None]) -> pa.Array:
    counts = np.stack([ngram_counts(text) for text in texts])
    unknown = ~counts.any(axis=1) | (not model.languages)
    if not model.languages:
        lang, score, rejected = [UNKNOWN] * len(texts), np.zeros(len(texts)), unknown
    else:
        similar = _vectors(counts, model.idf) @ model.centroids.T
        best = similar.argmax(axis=1)
        score = np.where(unknown, 0, np.clip(similar.max(axis=1), 0, 1)).astype(float)
        lang = np.where(unknown, UNKNOWN, np.array(model.languages, dtype=object)[best])
        rejected = unknown | (score < REJECT_BELOW * model.floors[best, _lengths(counts)])
    return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score), pa.array(rejected)], fields=list(_FOUND))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``rejected`` of every row.

    Texts that are null or have no letter are ``und`` with score 0 and
    rejected; so is every text if no language was learned. Only the text
    decides, so repeated rows agree. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = rows.select("doc_id", language_column(model, rows).alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
