"""Groups spelling variants: words one edit apart, led by their most frequent form.

Letters are reduced to a few symbols. One edit between two words is at most one edit between
their reduced forms, and those have few enough neighbours to write all of them out and look
them up. What meets that way is compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import cut, whole_text

SYMBOLS = "01234567"
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_in(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, word) per run of Latin letters in the whole texts, A-Z lower-cased; NULL text has none."""
    text = F.translate(whole_text(text_col), UPPER, LOWER)
    return docs.select(F.col(id_col), F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def reduced(word: Column) -> Column:
    """The word with each letter replaced by one of eight symbols, by the letter's hash."""
    symbol = lambda letter: F.substring(F.lit(SYMBOLS), F.pmod(F.xxhash64(letter), F.lit(len(SYMBOLS))).cast("int") + 1, F.lit(1))
    return F.concat_ws("", F.transform(F.split(word, ""), symbol))


def neighbourhood(form: Column) -> Column:
    """A reduced word, all that one deletion makes of it, and all that one replacement by a higher symbol does.

    Lower symbols and insertions are left to the other word of a pair, for which they are a
    higher symbol or a deletion. So words one edit apart meet, and from one side only unless
    they are reduced alike.
    """
    before = lambda at: F.substring(form, F.lit(1), at - 1)
    after = lambda at: F.substring(form, at + 1, F.length(form))
    places = F.sequence(F.lit(1), F.length(form))
    shorter = F.transform(places, lambda at: F.concat(before(at), after(at)))
    higher = lambda at: F.filter(F.split(F.lit(SYMBOLS), ""), lambda s: s > F.substring(form, at, F.lit(1)))
    replaced = F.flatten(F.transform(places, lambda at: F.transform(higher(at), lambda s: F.concat(before(at), s, after(at)))))
    return F.array_distinct(F.concat(F.array(form), shorter, replaced))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) of the distinct ``words`` (word, n) that are one edit apart, both ways round."""
    own = words.withColumn("form", reduced(F.col("word")))
    left = own.select("word", "n", F.posexplode(neighbourhood(F.col("form"))).alias("at", "form"))
    right = own.select("form", F.col("word").alias("near"), F.col("n").alias("near_n"))
    once = (F.col("at") > 0) | (F.col("word") < F.col("near"))  # words reduced alike find each other
    pairs = left.join(right, "form").where(once & (F.levenshtein("word", "near", 1) == 1))
    one_way = F.struct("word", "near", "near_n")
    other_way = F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(one_way, other_way)))


def _ends(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms that starts at each word ends.

    Every round doubles the distance that a word looks ahead.
    """
    ahead = cut(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = cut(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        ahead = step.drop("moved")
        if step.where("moved").isEmpty():
            return ahead


def variants(words: DataFrame, least_length: int = 5, least_count: int = 3, lead: int = 2) -> DataFrame:
    """Spelling variants among the ``word`` column of ``words``, one row per occurrence; other columns are ignored.

    Returns each distinct word of at least ``least_length`` letters and ``least_count``
    occurrences: its count ``n``, ``n_near`` (words one inserted, deleted or replaced letter
    away), its ``form`` (the most frequent of these, the first in code-point order at a tie, if
    it occurs at least ``lead`` times as often as the word; else NULL) with its count ``form_n``,
    and ``root``, the end of the chain of forms (the word itself if it has none). ``lead`` must
    exceed 1, so chains end. NULL words are ignored; no words give no rows.
    """
    counted = cut(words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))
    # The least of (-count, word) is the most frequent word, and the first of equals.
    best = near_words(counted).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    )
    leads = -F.col("best.n") >= lead * F.col("n")
    judged = cut(
        counted.join(best, "word", "left").select(
            "word",
            F.when(leads, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(leads, -F.col("best.n")).alias("form_n"),
        )
    )
    roots = _ends(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
