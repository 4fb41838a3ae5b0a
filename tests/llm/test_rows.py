"""What Python workers keep for themselves between tasks."""

import re
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tremorcast.llm import simhash
from tremorcast.llm.language_id import fit_language_model, identify_languages


def _kept_mb(spark) -> int:
    """The most memory that any of the idle workers holds."""

    def own(batches):
        for _ in batches:
            pass
        status = Path("/proc/self/status").read_text()
        yield pa.record_batch([pa.array([int(re.search(r"RssAnon:\s+(\d+)", status)[1]) // 1024])], ["mb"])

    return max(r["mb"] for r in spark.range(0, 16, 1, 16).mapInArrow(own, "mb long").collect())


@pytest.mark.skipif(sys.platform != "linux", reason="reads /proc")
def test_workers_give_back_the_memory_of_texts(spark):
    text = F.concat(F.lit("the "), F.repeat(F.concat(F.col("id").cast("string"), F.lit(" quick brown foxes ")), 150))
    docs = spark.range(0, 40_000, 1, 4).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("en").alias("lang"))
    few = docs.where("doc_id % 1000 = 0")
    for rows in (few, docs):
        identify_languages(rows, fit_language_model(rows)).write.format("noop").mode("overwrite").save()
        simhash.fingerprints(rows).write.format("noop").mode("overwrite").save()
        if rows is few:
            before = _kept_mb(spark)
    assert _kept_mb(spark) < before + 25
