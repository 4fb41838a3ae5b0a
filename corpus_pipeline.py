"""From raw documents to packed training sequences.

Five stages, each reading what the one before it kept: documents in no known
language go, then exact copies, then near copies; personal data is masked;
and the remaining texts are packed. Every stage but the last returns the
columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorcast.llm import bpe, exact_dedup, language_id, packing, pii, simhash
from tremorcast.sources.storage import shared_root
from tremorcast.sources.tables import table_path

# Keys to look up in memory (about 150 MB); beyond that documents are shuffled to them.
BROADCAST_IDS = 1_000_000


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled documents teach.

    Without any labelled document nothing can be judged, so all stay.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit_language_model(docs.where(F.coalesce(~held_out, F.lit(True))))
    if not model.languages:
        return docs
    found = language_id.language_column(model, docs)
    return docs.select(F.struct(*docs.columns).alias("doc"), found.alias("found")).where("not found.rejected").select("doc.*")


def _keyed(docs: DataFrame) -> DataFrame:
    """Every row as ``doc``, its ``text``, and a ``key`` by which the first of several copies is chosen.

    The key tells texts apart that share an id. Rows without an id come last.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.sha2(text, 256).alias("sha256"))
    return docs.select(F.struct(*docs.columns).alias("doc"), text.alias("text"), key.alias("key"))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``rows`` whose key isn't in the column ``doc_id`` of ``dropped``."""
    dropped = dropped.select(F.col("doc_id").alias("key")).distinct().checkpoint()
    few = dropped.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return rows.join(F.broadcast(dropped) if few else dropped, "key", "left_anti").select("doc.*")


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each text.

    That is the one with the smallest id; null ids come last. Null and empty
    texts are equal. A row that repeats both id and text stays beside the
    first, and of rows without an id one per text stays. An id that is
    repeated with another text is another document.
    """
    nameless = docs.where("doc_id is null").dropDuplicates(["text"])
    rows = _keyed(docs.where("doc_id is not null").unionByName(nameless))
    return _without(rows, exact_dedup.exact_duplicates(rows, id_col="key").where("not kept"))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of similar fingerprints.

    Ids, nulls and repeated rows are treated as among exact copies; texts
    without words form one group.
    """
    rows = _keyed(docs)
    found = simhash.near_duplicates(rows, shingle_words=4, max_distance=4, id_col="key")
    return _without(rows, found.where("doc_id != component_id"))


def masked_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and the words that reveal it in every text.

    Every row stays, repeated ones and null ids too. Null texts stay null;
    ``n_chars`` follows the new text.
    """
    found = pii.find_personal_data(docs, keep=tuple(docs.columns))
    spans = F.array_sort(
        F.transform(F.concat("spans", "term_spans"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    )
    masked = found.withColumn("places", spans).withColumn("clean", pii.sanitised(F.col("text"), F.col("places")))
    changed = F.size("places") > 0
    new = {"text": F.when(changed, F.col("clean")), "n_chars": F.when(changed, F.length("clean"))}
    columns = [
        F.coalesce(new[f.name].cast(f.dataType), F.col("kept_columns")[f.name]).alias(f.name)
        if f.name in new
        else F.col("kept_columns")[f.name].alias(f.name)
        for f in docs.schema.fields
    ]
    return masked.select(*columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every piece of every document in a sequence of 2048 tokens.

    Every row is packed, repeated ones and null ids too; a null text is empty.
    """
    return packing.pack_documents(docs, bpe.default_tokenizer())


STAGES = [
    ("language", known_language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("personal data", masked_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written to a new folder and read again."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
