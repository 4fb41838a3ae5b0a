"""Personal data in texts, and the words that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. Words in the same text as such a value may still identify its owner.
How much they reveal is estimated from the whole corpus: if the value is
rare in general but common among the texts that use the word, the word
gives away most of the value's information content. Such words are
generalised, or removed when they reveal nearly everything. The same is asked
of the parts that values share, such as the domain of an address, so a word
that gives away whose address it is goes even if each address occurs once.

Everything runs as DataFrame functions. Values, words and counts travel
between tasks; texts only where too many rows hold revealing words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.sources.storage import shared_root

# The patterns start only where a run of their first characters starts (or the last match ended)
# and never give characters back, so their cost stays in proportion to the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_WORD = r"\p{L}{3,}+"
# Different texts that must hold a word and a value before the word can count as revealing it.
MIN_TEXTS = 3
# How many times likelier a word must make a value; what most texts hold identifies nobody.
MIN_GAIN = 10
GENERALISE_FROM = 0.6
REMOVE_FROM = 0.9
# Rows of numbers to join in memory (about 50 MB); beyond that all texts are shuffled to them.
BROADCAST_ROWS = 500_000
# The same for values, which are longer.
BROADCAST_VALUES = 100_000
_BLOCK = 128


def _scan(values: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """What ``step`` has made of the values before each position."""

    def run(part: Column, first: Column) -> Column:
        state = F.struct(first.cast("long").alias("now"), F.array().cast("array<long>").alias("seen"))
        add = lambda s, x: F.struct(step(s["now"], x).alias("now"), F.concat(s["seen"], F.array(s["now"])).alias("seen"))
        return F.aggregate(part, state, add)["seen"]

    # Appending copies the array, so long arrays are done in blocks.
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _BLOCK).cast("int")),
        lambda b: F.slice(values, b * _BLOCK + 1, _BLOCK),
    )
    totals = F.transform(blocks, lambda part: F.aggregate(part, F.lit(0).cast("long"), step))
    scanned = F.flatten(F.zip_with(blocks, run(totals, start), run))
    return F.when(F.size(values) > 0, scanned).otherwise(F.array().cast("array<long>"))


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    if kind == "card":
        doubled = F.array(*[F.lit(sum(divmod(2 * d, 10))) for d in range(10)])
        digit = lambda i: F.substring(F.lpad(digits, 20, "0"), i, F.lit(1)).cast("int")
        total = F.aggregate(
            F.sequence(F.lit(1), F.lit(20)),
            F.lit(0),
            lambda t, i: t + F.when(i % 2 == 0, digit(i)).otherwise(F.element_at(doubled, digit(i) + 1)),
        )
        return F.when(F.length(digits).between(16, 19), total % 10 == 0).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _valid_spans(kind: str) -> Column:
    joined = F.arrays_zip(F.col(f"_b_{kind}").alias("b"), F.col(f"_s_{kind}").alias("s"), F.col(f"_m_{kind}").alias("m"))
    spans = F.transform(
        joined,
        lambda x: F.struct(
            F.lit(kind).alias("kind"),
            (x["b"] + x["s"]["gap"]).alias("start"),
            (x["b"] + x["s"]["gap"] + x["s"]["match"]).alias("end"),
            x["m"].alias("value"),
        ),
    )
    return F.filter(spans, lambda x: _valid(kind, x["value"]))


def _with_spans(rows: DataFrame) -> DataFrame:
    """Add ``spans``: kind, start, end (code points, end exclusive) and value, by kind and start."""
    for kind, pattern in PATTERNS.items():
        rows = rows.withColumn(f"_m_{kind}", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    for kind, pattern in PATTERNS.items():
        gaps = F.when(F.size(f"_m_{kind}") > 0, F.split("text", pattern, -1)).otherwise(F.array().cast("array<string>"))
        rows = rows.withColumn(f"_g_{kind}", gaps)
    for kind in PATTERNS:
        # A match starts after the gaps and matches before it and its own gap.
        steps = F.zip_with(
            F.slice(f"_g_{kind}", 1, F.size(f"_m_{kind}")),
            f"_m_{kind}",
            lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("match")),
        )
        rows = rows.withColumn(f"_s_{kind}", steps).drop(f"_g_{kind}")
    for kind in PATTERNS:
        steps = F.transform(f"_s_{kind}", lambda s: (s["gap"] + s["match"]).cast("long"))
        rows = rows.withColumn(f"_l_{kind}", steps)
    for kind in PATTERNS:
        before = _scan(F.col(f"_l_{kind}"), F.lit(0), lambda total, x: total + x)
        rows = rows.withColumn(f"_b_{kind}", before)
    found = [_valid_spans(kind) for kind in PATTERNS]
    temporary = [f"_{part}_{kind}" for part in "mslb" for kind in PATTERNS]
    return rows.withColumn("spans", F.concat(*found)).drop(*temporary)


def _entities(span: Column) -> Column:
    """What a span could give away: its value, and the part of it that other values of the owner share."""
    value = F.lower(span["value"])
    shared = {
        "email": F.array(F.regexp_extract(value, "^[a-z]{3,}", 0), F.regexp_extract(value, "@.*", 0)),
        "ip": F.array(F.regexp_extract(value, r"^(?:[0-9]+\.){3}", 0)),
        "phone": F.array(F.regexp_extract(F.regexp_replace(value, "[^+0-9]", ""), "^(.*)....$", 1)),
    }
    parts = F.array().cast("array<string>")
    for kind, found in shared.items():
        parts = F.when(span["kind"] == kind, found).otherwise(parts)
    named = F.transform(F.filter(parts, lambda part: part != ""), lambda part: F.concat(span["kind"], F.lit(" "), part))
    return F.concat(F.array(value), named)


def _small(rows: DataFrame, most: int) -> DataFrame:
    """The checkpointed rows, marked to be joined in memory if they are at most ``most``."""
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows


def _split(rows: DataFrame, values: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` JOIN ``values`` (checkpointed, one row per row_key), and the rows without a value.

    Only keys are looked up in memory, however long the values are, and only
    texts with a value travel to it.
    """
    keys = _small(values.select("row_key"), BROADCAST_ROWS)
    return rows.join(keys, "row_key", "left_semi").join(values, "row_key"), rows.join(keys, "row_key", "left_anti")


def revealing_terms(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How much each word reveals of each entity (a value or a part that values share): entity, term,
    disclosure, action; and the entities and words of each row_key that has any entity.

    With P(value) the share of all texts that hold the value and
    P(value | word) that among texts with the word, the disclosure is
    1 - log P(value | word) / log P(value): 0 if the word tells nothing, 1 if
    it always comes with the value. Copies of one text count once.
    """
    rows = rows.select("row_key", "text", F.xxhash64("text").alias("text_key"))
    copies = rows.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    total = copies.count()
    # Each of n copies counts as 1/n, so sums of shares are numbers of different texts.
    rows = rows.join(_small(copies.where("copies > 1").checkpoint(), BROADCAST_ROWS), "text_key", "left")
    rows = rows.select("row_key", "text", (1 / F.coalesce("copies", F.lit(1))).alias("share"))
    different = F.round(F.sum("share"))

    entities = F.array_distinct(F.flatten(F.transform("spans", _entities)))
    # A filter on the spans themselves would find them a second time, so it follows the explosion.
    mentions = _with_spans(rows).select("row_key", "share", F.explode_outer(entities).alias("entity"))
    mentions = mentions.where(F.col("entity").isNotNull()).checkpoint()
    holding = mentions.groupBy("entity").agg(different.alias("holding")).where(F.col("holding") >= MIN_TEXTS).checkpoint()
    held = mentions.join(_small(holding, BROADCAST_VALUES), "entity").groupBy("row_key").agg(F.collect_set("entity").alias("entities")).checkpoint()

    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0)))
    beside = _split(rows, held)[0].select("row_key", "share", "entities", words.alias("words")).checkpoint()
    pairs = _word_pairs(beside).groupBy("entity", "term")
    pairs = pairs.agg(different.alias("together")).where(F.col("together") >= MIN_TEXTS).checkpoint()
    texts = rows.select("share", F.explode(words).alias("term")).groupBy("term").agg(different.alias("texts"))
    known = F.least(F.col("together") / F.col("texts"), F.lit(1.0))
    general = F.least(F.col("holding") / F.lit(max(total, 1)), F.lit(1.0))
    disclosure = F.when(known >= MIN_GAIN * general, 1 - F.log(known) / F.log(general)).otherwise(0.0)
    action = F.when(disclosure >= REMOVE_FROM, "remove").otherwise("generalise")
    terms = (
        pairs.join(texts, "term")
        .join(holding, "entity")
        .select("entity", "term", disclosure.alias("disclosure"), action.alias("action"))
        .where(F.col("disclosure") >= GENERALISE_FROM)
    )
    return terms, beside


def _word_pairs(beside: DataFrame) -> DataFrame:
    """Every word of a text with every entity in it."""
    words = beside.select("row_key", "share", "entities", F.explode("words").alias("term"))
    return words.select("row_key", "share", "term", F.explode("entities").alias("entity"))


def _with_term_spans(found: DataFrame) -> DataFrame:
    """Add ``term_spans``: every place of the words in the map ``actions`` that is outside ``spans``."""
    none = F.array().cast("array<string>")
    found = found.withColumn("_w", F.when(F.col("actions").isNotNull(), F.regexp_extract_all("text", F.lit(_WORD), F.lit(0))).otherwise(none))
    found = found.withColumn("_g", F.when(F.size("_w") > 0, F.split("text", _WORD, -1)).otherwise(none))
    steps = F.zip_with(
        F.slice("_g", 1, F.size("_w")),
        "_w",
        lambda gap, word: F.struct(F.length(gap).alias("gap"), F.length(word).alias("size"), F.lower(word).alias("term")),
    )
    found = found.withColumn("_s", steps)
    found = found.withColumn("_l", F.transform("_s", lambda s: (s["gap"] + s["size"]).cast("long")))
    found = found.withColumn("_b", _scan(F.col("_l"), F.lit(0), lambda total, x: total + x))
    places = F.transform(
        F.arrays_zip(F.col("_b").alias("b"), F.col("_s").alias("s")),
        lambda x: F.struct(
            F.concat(F.lit("term_"), F.try_element_at("actions", x["s"]["term"])).alias("kind"),
            (x["b"] + x["s"]["gap"]).alias("start"),
            (x["b"] + x["s"]["gap"] + x["s"]["size"]).alias("end"),
            x["s"]["term"].alias("value"),
        ),
    )
    found = found.withColumn("_p", F.filter(places, lambda p: p["kind"].isNotNull()))
    apart = lambda p: F.forall("spans", lambda s: (s["end"] <= p["start"]) | (s["start"] >= p["end"]))
    return found.withColumn("term_spans", F.filter("_p", apart)).drop("_w", "_g", "_s", "_l", "_b", "_p")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Spans of personal data and of words that reveal it.

    One row per input row: the columns named in ``keep``, ``doc_id``,
    ``spans`` and ``term_spans``, arrays of kind, start, end (in code points,
    end exclusive) and value. Kinds are email, ip, card and phone, in that
    order and then by start; ``term_spans`` hold the kinds term_generalise
    and term_remove, at every place of a revealing word in a text with the
    value. Null and empty texts have no spans. Repeated rows and
    null ids are treated like any other row. Columns not named are ignored.
    """
    shared_root(docs.sparkSession)
    rows = docs.select(
        F.struct(*keep).alias("kept_columns") if keep else F.lit(None).alias("kept_columns"),
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).withColumn("row_key", F.xxhash64("doc_id", "text"))
    terms, beside = revealing_terms(rows)
    # Only the words that a text has, as a common value may be revealed by very many others.
    actions = _word_pairs(beside).join(terms, ["entity", "term"])
    # A word that reveals several values is treated as the most revealed one asks for.
    actions = actions.groupBy("row_key", "term").agg(F.max("action").alias("action"))
    actions = actions.groupBy("row_key").agg(F.map_from_entries(F.collect_list(F.struct("term", "action"))).alias("actions"))
    revealed, others = _split(rows, actions.checkpoint())
    found = _with_term_spans(_with_spans(revealed.unionByName(others, allowMissingColumns=True)))
    return found.select("kept_columns", "doc_id", "text", "spans", "term_spans")


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; spans are sorted by start.

    Words to remove leave nothing behind. Where spans overlap, all their
    characters go.
    """
    covered = _scan(F.transform(spans, lambda s: s["end"]), F.lit(0), lambda a, b: F.greatest(a, b))
    kind = lambda s: F.when(s["kind"] == "term_remove", "").when(s["kind"] == "term_generalise", "[WORD]").otherwise(
        F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
    )
    pieces = F.zip_with(
        spans,
        covered,
        lambda s, done: F.when(
            s["end"] > done,
            F.concat(F.substring(text, done + 1, F.greatest(s["start"] - done, F.lit(0))), kind(s)),
        ).otherwise(""),
    )
    last = F.array_max(F.transform(spans, lambda s: s["end"]))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(F.array_join(pieces, ""), F.substring(text, last + 1, F.length(text)))
    )
