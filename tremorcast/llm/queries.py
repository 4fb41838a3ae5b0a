"""One job per operator over a folder of tables, with the results reduced to ids, places and digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorcast.llm import (
    alignment,
    bpe,
    embedding_dedup,
    exact_dedup,
    filter_audit,
    language_id,
    line_dedup,
    packing,
    pii,
    secret_scan,
    simhash,
    token_counts,
    warc,
)
from tremorcast.sources.storage import job_dir
from tremorcast.sources.tables import table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _places(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(_read(spark, data_dir, "documents"), bpe.default_tokenizer())


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of embeddings whose cosine is at least 0.98 within a label."""
    return embedding_dedup.near_duplicate_vectors(_read(spark, data_dir, "embeddings"))


def _learned_from(docs: DataFrame) -> tuple[language_id.LanguageModel, Column]:
    """A model of three quarters of the labelled documents, and which documents it never saw."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return language_id.fit_language_model(docs.where(~held_out)), held_out


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter is held out from learning."""
    docs = _read(spark, data_dir, "documents")
    model, held_out = _learned_from(docs)
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document each document is a copy of, with the digest of its normalised text."""
    return exact_dedup.exact_duplicates(_read(spark, data_dir, "documents"), digest_all=True)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find_personal_data(_read(spark, data_dir, "documents"))
    base, added = _places(F.col("spans")), _places(F.col("term_spans"))
    every = F.concat_ws(",", F.when(base != "", base), F.when(added != "", added))
    counts = [_count("spans", kind) for kind in pii.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), every.alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from newly written WARC archives."""
    records = warc.archive_round_trip(_read(spark, data_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = secret_scan.scan_secrets(_read(spark, data_dir, "documents"))
    counts = [_count("direct", kind) for kind in secret_scan.KINDS]
    digest = F.sha2(_places(F.col("direct")), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), _places(F.col("spans")).alias("spans"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded text of every document."""
    return bpe.encode_digests(_read(spark, data_dir, "documents"), bpe.default_tokenizer())


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of several lines that an earlier one has."""
    return line_dedup.remove_repeated_passages(_read(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups within 4 bits."""
    found = simhash.near_duplicates(_read(spark, data_dir, "documents"), shingle_words=4, max_distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, data_dir: str, max_tokens: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a model's input.

    Counts are kept for the next run over the same folder.
    """
    found = token_counts.count_tokens(
        _read(spark, data_dir, "documents"),
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        job_dir(spark, data_dir, "token-counts"),
    )
    return found.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source in every possible order."""
    failures = filter_audit.filter_failures(_read(spark, data_dir, "documents"))
    return filter_audit.audit_filters(failures, _read(spark, data_dir, "labels"))


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece vocabulary line up on every document."""
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.align_tokens(_read(spark, data_dir, "documents"), *paths)
