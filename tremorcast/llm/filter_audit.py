"""How quality filters act on each other, for every order they could run in.

Each document passes or fails five filters, so the documents of a part of
the corpus fall into 2 x 2 x 2 x 2 x 2 cells. One pass over the texts counts
the cells. All questions about any order are then sums over that small
tensor: along each filter's axis they take the documents that pass, those
that fail, or both.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.sources.storage import shared_root

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SYMBOLS = "[#$%&*|]"

_PASS, _FAIL, _ALL = (1, 0), (0, 1), (1, 1)
_MEASURES = ["documents", "good", "toxic"]
_COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
_SCHEMA = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in _COUNTS)


def _text_failures(text: Column) -> dict[str, Column]:
    """Which filters a text fails by itself."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        "C": 100 * capitals.cast("long") > MAX_CAPITAL_PERCENT * F.length(text).cast("long"),
        "D": text.rlike(SYMBOLS),
    }


def filter_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """The filters that each document fails: ``doc_id``, ``part`` and booleans ``A`` to ``E``.

    A: under 200 words. B: fewer than half of the words are distinct. C: over
    2 % capitals. D: holds a symbol of markup or tables. E: a document with a
    smaller id has the same text. Null texts count as empty, null parts as
    ``''``. A null id counts as larger than any other. Repeated rows get the
    same answer each; other columns are ignored.
    """
    shared_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(part_col), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        *(failed.alias(name) for name, failed in _text_failures(text).items()),
    ).checkpoint()
    first = rows.groupBy(F.col("digest").alias("first_digest")).agg(F.min("doc_id").alias("first_id"))
    # The id is part of the key, so the copies of a text spread over all tasks.
    is_first = (F.col("digest") == F.col("first_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    return rows.join(first, is_first, "left").select(
        "doc_id", "part", "A", "B", "C", "D", F.col("first_digest").isNull().alias("E")
    )


def _selectors() -> tuple[list[tuple[str, int]], dict[str, np.ndarray]]:
    """All (order, step) pairs, and per question what each of them takes along each filter's axis."""
    steps, taken = [], {"kept": [], "removed": [], "failing": [], "unique_fails": []}
    for order in permutations(FILTERS):
        for step, name in enumerate(order, 1):
            earlier = order[: step - 1]
            steps.append(("".join(order), step))
            taken["kept"].append([_PASS if f in earlier or f == name else _ALL for f in FILTERS])
            taken["removed"].append([_FAIL if f == name else _PASS if f in earlier else _ALL for f in FILTERS])
            taken["failing"].append([_FAIL if f == name else _ALL for f in FILTERS])
            taken["unique_fails"].append([_FAIL if f == name else _PASS for f in FILTERS])
    return steps, {question: np.array(axes) for question, axes in taken.items()}


def audit_part(cells: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps of one part, from the counts of its cells."""
    tensor = np.zeros((len(_MEASURES), *[2] * len(FILTERS)), np.int64)
    tensor[(slice(None), *(cells[f].to_numpy(np.int64) for f in FILTERS))] = cells[_MEASURES].to_numpy(np.int64).T
    steps, taken = _selectors()
    found = {
        question: np.einsum("mabcde,sa,sb,sc,sd,se->ms", tensor, *np.moveaxis(axes, 1, 0))
        for question, axes in taken.items()
    }
    out = pd.DataFrame(steps, columns=["filter_order", "step"])
    out.insert(0, "part", cells["part"].iloc[0])
    out["kept"] = found["kept"][0]
    out["removed"], out["good_lost"], out["toxic_lost"] = found["removed"]
    out["redundant"] = found["failing"][0] - out["removed"]
    out["unique_fails"] = found["unique_fails"][0]
    filters = [order[step - 1] for order, step in steps]
    out["shapley"] = out.groupby(filters)["removed"].transform("sum")
    return out[["part", "filter_order", "step", *_COUNTS]]


def audit_filters(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of each of the 120 orders, per part.

    ``failures`` is the result of ``filter_failures``; ``labels`` holds
    ``doc_id``, ``quality`` and ``toxic``. One row per ``part``,
    ``filter_order`` and ``step`` with document counts: ``kept`` after the
    step, ``removed`` by it, ``redundant`` (fails this filter but went
    earlier), ``unique_fails`` (fails this filter alone), ``good_lost`` and
    ``toxic_lost`` (removed here, by label), and ``shapley`` (removed by this
    filter, summed over all orders; a 120th of it is the filter's fair share).

    Documents without a label count as neither good nor toxic. If an id has
    several labels, one that says so is enough. No documents give no rows.
    """
    labelled = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    yes = {name: F.count_if(F.col(name)).alias(name) for name in ("good", "toxic")}
    cells = (
        failures.join(labelled, "doc_id", "left")
        .groupBy("part", *FILTERS)
        .agg(F.count(F.lit(1)).alias("documents"), yes["good"], yes["toxic"])
    )
    return cells.groupBy("part").applyInPandas(audit_part, _SCHEMA)
