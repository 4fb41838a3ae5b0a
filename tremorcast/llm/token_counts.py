"""Token counts of whole texts, kept in a store so that no text is counted twice.

A count depends on the text and on the tokenizer alone. The store therefore
holds one row per pair of their digests. A run looks all its texts up,
encodes one copy of each text that the store lacks, appends those counts and
reads every answer from the store.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorcast.llm.bpe import Recent
from tremorcast.llm.rows import join_unevenly_used
from tremorcast.sources.storage import path_exists, shared_root

_STORED = "digest binary, n_tokens long, tokenizer string"
# Unicode white space. Byte-level vocabularies never merge a word with the white space behind it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def tokenizer_version(path: str) -> str:
    """A digest of the vocabulary file and of the library that reads it."""
    with open(path, "rb") as file:
        return hashlib.sha256(tokenizers.__version__.encode() + b"\n" + file.read()).hexdigest()


@lru_cache(maxsize=2)
def _word_counts(path: str) -> Recent:
    """The number of tokens of each word with the white space before it."""
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return Recent(lambda word: len(tokenizer.encode(word, add_special_tokens=False)))


def _encoded(texts: DataFrame, path: str) -> DataFrame:
    """``digest`` and ``n_tokens`` of every row of ``digest`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _word_counts(path).__getitem__
        for batch in batches:
            found = [sum(map(count, _WORDS.findall(text))) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(found, pa.int64())], ["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(run, "digest binary, n_tokens long")


def count_tokens(
    docs: DataFrame, tokenizer: str, store: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Count the tokens of every text with a byte-level vocabulary file.

    One row per input row: ``doc_id``, ``n_bytes`` (in UTF-8) and
    ``n_tokens``, without begin, end or padding tokens. Special tokens
    written out in a text count as one token. ``store`` is a folder that
    all executors reach; it is created when missing and may serve any number
    of corpora and tokenizers. Another vocabulary or library version finds
    none of the earlier counts.

    Null and empty texts have no tokens. Repeated rows and null ids pass
    through; other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    shared_root(spark)
    version = tokenizer_version(tokenizer)
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("digest"))
    rows = rows.checkpoint()

    def stored() -> DataFrame:
        counts = spark.read.schema(_STORED).parquet(store).where(F.col("tokenizer") == version)
        # Two runs at a time may both have stored a text.
        return counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    missing = rows.select("digest").distinct()
    if path_exists(spark, store):
        missing = missing.join(stored(), "digest", "left_anti")
    missing = missing.checkpoint()
    # Copies are reduced to one text before the shuffle. If few texts are missing, Spark looks them up before it, too.
    texts = docs.select(digest.alias("digest"), text.alias("text")).groupBy("digest").agg(F.min("text").alias("text"))
    new = _encoded(texts.join(missing, "digest", "left_semi"), tokenizer)
    new.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(store)
    return join_unevenly_used(rows, stored(), "digest").select("doc_id", "n_bytes", "n_tokens")
