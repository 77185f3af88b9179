"""Quality rules for documents, with a verdict on the hosts they come from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import WORD, cut, let, read, small, whole_text, words_of

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rules:
    """Limits beyond which a document fails, and the share of failures beyond which its host does."""

    min_words: int = 50
    repeat_percent: int = 50  # of words within repeated three-word windows
    symbol_percent: int = 20  # symbols of the characters in words; counts against the host only
    line_percent: int = 50  # lines that repeat an earlier one; counts against the host only
    host_rate: float = 0.8


def _words_in_repeats(words: Column) -> Column:
    """How many words stand in a three-word window that occurs at least twice."""
    windows = F.when(
        F.size(words) >= 3,
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(hashes: Column) -> Column:
        in_order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(rows: Column) -> Column:
            found = F.filter(
                rows,
                lambda x, k: ((k > 0) & (x["h"] == F.get(rows, k - 1)["h"])) | F.coalesce(x["h"] == F.get(rows, k + 1)["h"], F.lit(False)),
            )
            return F.sort_array(F.transform(found, lambda x: x["i"]))

        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        step = lambda a, i: F.struct((i + 3).alias("end"), (a["n"] + i + 3 - F.greatest(a["end"], i)).alias("n"))
        return F.aggregate(let(in_order, repeated), start, step, lambda a: a["n"])

    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def measures(text: Column) -> Column:
    """The counts that the rules are about, as one struct of longs."""

    def of(words: Column) -> list[Column]:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        return [
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            let(lines, F.size).cast("long").alias("n_lines"),
            _words_in_repeats(words).cast("long").alias("n_repeat_words"),
        ]

    return let(words_of(text), lambda words: F.struct(*of(words)))


def _fails(m: Column, rules: Rules) -> Column:
    return (m["n_words"] < rules.min_words) | (100 * m["n_repeat_words"] > rules.repeat_percent * m["n_words"])


def _counts_against_host(m: Column, rules: Rules) -> Column:
    return (
        _fails(m, rules)
        | (100 * m["n_symbols"] > rules.symbol_percent * m["word_chars"])
        | (100 * m["n_dup_lines"] > rules.line_percent * m["n_lines"])
    )


def rejected_hosts(judged: DataFrame, rules: Rules) -> DataFrame:
    """(host, rate) of the hosts whose documents fail too often, from one (host, fails) per document.

    A host's rate is drawn towards the rate of all hosts, by a beta prior fitted to the
    spread between hosts beyond what chance explains. A host with few documents thus needs
    more than a few failures. Documents without a host form one of their own.
    """
    # Read twice below; without the cut, every text would be measured twice.
    hosts = cut(judged.groupBy("host").agg(F.count("*").alias("n"), F.count_if("fails").alias("failed")))
    rate = F.col("failed") / F.col("n")
    k, n, mean, spread, chance = hosts.agg(
        F.count("*"), F.sum("n"), F.sum("failed") / F.sum("n"), F.var_pop(rate), F.avg(1 / F.col("n"))
    ).first()
    if not k:
        return hosts.select("host", F.lit(0.0).alias("rate"))
    even = mean * (1 - mean)
    beyond = max(spread - even * chance, 1e-6)
    strength = min(max(even / beyond - 1, 2.0), float(n))
    shrunk = (F.col("failed") + strength * mean) / (F.col("n") + strength)
    return hosts.select("host", shrunk.alias("rate")).where(F.col("rate") > rules.host_rate)


def judge(docs: DataFrame, rules: Rules = Rules(), id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """(id, counts, base_failed, kept) for each row: it fails by itself, or with its host.

    NULL text has no words and fails. Repeated rows are judged, and count, each time.
    """
    measured = cut(docs.select(F.col(id_col).alias("_id"), F.col(host_col).alias("_host"), measures(whole_text(text_col)).alias("_m")))
    judged = measured.select(F.col("_host").alias("host"), _counts_against_host(F.col("_m"), rules).alias("fails"))
    hosts = small(cut(rejected_hosts(judged, rules)))
    counts = [F.col(f"_m.{c}").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    failed = _fails(F.col("_m"), rules)
    return measured.join(hosts, F.col("_host").eqNullSafe(F.col("host")), "left").select(
        F.col("_id").alias(id_col), *counts, failed.alias("base_failed"), (~failed & F.col("rate").isNull()).alias("kept")
    )


def keep_good(docs: DataFrame, rules: Rules = Rules(), text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, unchanged. Texts are measured again instead of being shuffled."""
    # Each pass takes all it needs from one expression: a column of measures would be computed
    # again for every condition that a filter has on it.
    verdict = lambda of: let(measures(whole_text(text_col)), lambda m: of(m, rules))
    hosts = small(cut(rejected_hosts(docs.select(F.col(host_col).alias("host"), verdict(_counts_against_host).alias("fails")), rules)))
    return docs.where(~verdict(_fails)).join(hosts, docs[host_col].eqNullSafe(hosts["host"]), "left_anti")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rule counts and verdict, with its source as the host."""
    return judge(read(spark, folder, "documents"))
