"""Finds personal data, and the terms that give it away, and writes texts without them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import BLANK, SHORT_LIST, cut, let, read, small, whole_text, words_of

KINDS = ("email", "ip", "card", "phone", "term")
LOCAL = "A-Za-z0-9._%+-"
# Every match is the leftmost and longest. Where a run of characters can't begin a match, no
# later start within it can either, so the guards and possessive repeats only save time.
PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
PRIOR = 1.0  # further lines of its own that a term needs to weigh as much as the rate of all terms
DISCLOSED = 0.9  # share of an entity's information content that a term may not give away


def _passes(kind: str, match: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("decimal(38,0)") <= 255, F.lit(False)))
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "phone":
        return F.length(digits).between(10, 15)

    def luhn(number: Column) -> Column:
        digit = lambda i: F.substring(number, -i, F.lit(1)).cast("int")
        doubled = lambda d: 2 * d - F.when(d > 4, 9).otherwise(0)
        total = F.aggregate(
            F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda n, i: n + F.when(i % 2 == 1, digit(i)).otherwise(doubled(digit(i)))
        )
        return total % 10 == 0

    return let(digits, lambda n: F.when(F.length(n).between(14, 19), luhn(n)).otherwise(False))


def _spans(text: Column, kind: str) -> Column:
    """The valid matches of a kind as (start, kind, end, value), counted in code points."""
    order = F.lit(KINDS.index(kind))
    span = "array<struct<start: int, kind: int, end: int, value: string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["found"])
        here = F.struct(begin.alias("start"), order.alias("kind"), end.alias("end"), piece["found"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(here)).alias("spans"))

    found = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    pieces = F.zip_with(
        F.split(text, PATTERNS[kind]), found, lambda gap, m: F.struct(gap.alias("gap"), m.alias("found"))
    )
    located = F.aggregate(F.filter(pieces, lambda p: p["found"].isNotNull()), start, step, lambda s: s["spans"])
    return F.when(text.rlike(NEEDS[kind]), F.filter(located, lambda s: _passes(kind, s["value"]))).otherwise(F.array().cast(span))


def _term_spans(text: Column, terms: Column) -> Column:
    """Where the listed words stand, in the form of ``_spans``."""
    span = "array<struct<start: int, kind: int, end: int, value: string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))

    def step(state: Column, word: Column) -> Column:
        end = state["at"] + F.length(word)
        here = F.struct(state["at"].alias("start"), F.lit(KINDS.index("term")).alias("kind"), end.alias("end"), word.alias("value"))
        spans = F.when(F.array_contains(terms, word), F.concat(state["spans"], F.array(here))).otherwise(state["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    return F.aggregate(F.split(text, f"[{BLANK}]"), start, step, lambda s: s["spans"])


def _without(text: Column, spans: Column) -> Column:
    """The text with personal data generalised to its kind and disclosing terms removed."""
    labels = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS[:-1]), F.lit(""))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        overlaps = s["start"] < state["at"]
        before = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        out = F.when(overlaps, state["out"]).otherwise(F.concat(state["out"], before, F.get(labels, s["kind"])))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    return F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def personal_spans(text: Column) -> Column:
    """All e-mail addresses, IP addresses, card and phone numbers of a text, by start."""
    return F.sort_array(F.concat(*(_spans(text, kind) for kind in KINDS[:4])))


def disclosing_terms(found: DataFrame, docs: DataFrame, prior: float = PRIOR, disclosed: float = DISCLOSED) -> DataFrame:
    """(term, share): words that give away a personal value, from ``found`` (text, base) and all ``docs`` (text).

    Within a corpus of ``N`` lines, a value on ``n`` of them has an information content of
    ``log(N / n)``. A term tells as much of it as their pointwise mutual information, which
    follows from the rate at which the term's lines have the value. One line shows no rate, and
    copies of it add nothing, so each term's own rate is trusted as far as it has further,
    different lines with the value; for the rest, the rate of all terms and values stands in.
    """
    values = F.array_distinct(F.transform("base", lambda s: s["value"]))
    lines = found.where(F.size("base") > 0).select(F.explode(F.split("text", "\n")).alias("line"), values.alias("values"))
    marked = lines.withColumn("value", F.explode("values")).where(F.contains("line", "value")).select("line", "value")
    together = (
        marked.withColumn("term", F.explode(F.array_distinct(words_of(F.replace("line", "value", F.lit(" "))))))
        .groupBy("value", "term")
        .agg(F.count_distinct(F.xxhash64("line")).alias("lines"), F.count("*").alias("both"))
    )
    everywhere = docs.select(F.explode(F.split("text", "\n")).alias("line"))
    total = F.lit(max(docs.select(F.size(F.split("text", "\n")).alias("n")).agg(F.sum("n")).first()[0] or 1, 2))
    counted = everywhere.select(F.explode(F.array_distinct(words_of(F.col("line")))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    # Words that touch a value, as in <value>, stand alone only once it is cut out.
    n_term = F.greatest(F.coalesce("n_term", F.lit(0)), "both")
    pairs = together.join(marked.groupBy("value").agg(F.count("*").alias("n_value")), "value").join(counted, "term", "left")
    pairs = cut(pairs.select("term", "lines", "both", "n_value", n_term.alias("n_term")))
    pooled = F.lit(pairs.agg(F.sum("both") / F.sum("n_term")).first()[0] or 0.0)
    rate = ((F.col("lines") - 1) * F.col("both") / F.col("n_term") + prior * pooled) / (F.col("lines") - 1 + prior)
    told = F.log(rate * total / F.col("n_value")) / F.log(total / F.col("n_value"))
    return pairs.groupBy("term").agg(F.max(told).alias("share")).where(F.col("share") >= disclosed)


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prior: float = PRIOR, disclosed: float = DISCLOSED) -> DataFrame:
    """(id, base, spans, sanitised) per row: personal data, also with the terms that disclose it, and the text without.

    Spans are (start, kind, end, value) with ``kind`` an index into ``KINDS``. In the sanitised
    text, personal data is generalised to its kind in brackets, and disclosing terms are
    removed; overlapping spans are replaced as one. NULL text is empty. Rows pass one by one,
    repeated ones included; extra columns play no part.
    """
    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    found = cut(rows.select("text", personal_spans(F.col("text")).alias("base")).where(F.size("base") > 0))
    listed = small(cut(disclosing_terms(found, rows, prior, disclosed).select("term")), SHORT_LIST // 2)
    named = rows.withColumn("name", F.xxhash64("text"))
    words = named.select("id", "name", F.explode(F.array_distinct(words_of(F.col("text")))).alias("term"))
    touched = words.join(listed, "term", "left_semi").groupBy("id", "name").agg(F.collect_set("term").alias("terms"))
    touched = small(cut(touched.select(F.col("id").alias("_id"), F.col("name").alias("_name"), "terms")))
    return (
        named.join(touched, F.col("id").eqNullSafe(F.col("_id")) & (F.col("name") == F.col("_name")), "left")
        .withColumn("base", personal_spans(F.col("text")))
        .withColumn("spans", F.when(F.col("terms").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", _term_spans(F.col("text"), F.col("terms"))))))
        .select(F.col("id").alias(id_col), "base", "spans", _without(F.col("text"), F.col("spans")).alias("sanitised"))
    )


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and the list of the personal data in every document."""
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return sanitise(read(spark, folder, "documents")).select(
        "doc_id",
        *(count(i).alias(f"n_{k}") for i, k in enumerate(KINDS[:4])),
        F.sha2(listed("base"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
