"""Formats conversations for training: checks the order of turns and marks what is learned."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import let


@dataclass(frozen=True)
class Template:
    """How a conversation is written, and which orders of roles it accepts.

    ``reserved`` lists further strings that the model's vocabulary treats as controls. They and
    the template's own marks never appear within a formatted role or text.
    """

    open: str = "<|im_start|>"
    between: str = "<|im_sep|>"
    close: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    learned: tuple[str, ...] = ("assistant",)
    follows: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    ends: tuple[str, ...] = ("assistant",)


def escaped(text: Column, template: Template) -> Column:
    """Breaks every control string with a backslash after its first character; doubles backslashes."""
    controls = (template.open, template.between, template.close, *template.reserved)
    begins = [f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in controls]
    return F.regexp_replace(text, "|".join([r"\\", *begins]), r"$0\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    rows: DataFrame, template: Template = Template(), id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """(id, n_turns, valid, first_bad_turn, segments, formatted), one row per conversation.

    ``segments`` are the pieces of the formatted text in order, each with a flag: true for the
    text of learned roles, false for marks and all else. A state machine over the roles says
    whether the order of turns is valid, and at which turn (from 0) it first is not; invalid
    conversations are formatted all the same. Turns come by number, rows with equal or NULL
    numbers (first) by role and text; repeated rows are turns of their own. NULL roles and
    texts count as empty, rows with a NULL id as one conversation.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    turns = rows.groupBy(F.col(id_col).alias("_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    allowed = F.create_map(*(F.lit(x) for state, roles in template.follows.items() for role in roles for x in (f"{state}>{role}", role)))
    start = F.struct(F.lit("").alias("state"), F.lit(0).alias("n"), F.lit(None).cast("int").alias("bad"))

    def step(at: Column, t: Column) -> Column:
        accepted = F.element_at(allowed, F.concat(at["state"], F.lit(">"), t["role"]))
        return F.struct(
            t["role"].alias("state"), (at["n"] + 1).alias("n"), F.coalesce(at["bad"], F.when(accepted.isNull(), at["n"])).alias("bad")
        )

    run = F.aggregate("turns", start, step)
    pieces = F.transform(
        "turns",
        lambda t: F.array(
            F.struct(F.concat(F.lit(template.open), escaped(t["role"], template), F.lit(template.between)).alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(t["text"], template).alias("text"), t["role"].isin(*template.learned).alias("loss")),
            F.struct(F.lit(template.close).alias("text"), F.lit(False).alias("loss")),
        ),
    )
    return (
        turns.withColumns({"run": run, "segments": F.flatten(pieces)})
        .select(
            F.col("_id").alias(id_col),
            F.size("turns").cast("long").alias("n_turns"),
            (F.col("run.bad").isNull() & F.col("run.state").isin(*template.ends)).alias("valid"),
            F.col("run.bad").alias("first_bad_turn"),
            "segments",
        )
        .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
    )


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    written = F.filter(F.split(formatted, re.escape(template.close)), lambda t: t != "")
    inner = lambda t: F.split(F.substring(t, len(template.open) + 1, 2**31 - 1), re.escape(template.between))
    return F.transform(
        written, lambda t: let(inner(t), lambda p: F.struct(unescaped(p[0]).alias("role"), unescaped(p[1]).alias("text")))
    )


def digest(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Sizes and digests of what formatted conversations say, read back from their text and loss flags."""
    said = F.array_join(F.transform(read_turns(F.col("formatted"), template), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = unescaped(F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), ""))
    return formatted.withColumn("learned", learned).select(
        formatted.columns[0],
        "n_turns",
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
