"""Rebuild conversations from messages that quote what they answer.

A line that starts with ``>`` is quoted, once for each ``>``.  Quoted lines
are matched with the message of the same conversation that first wrote
them, which tells what a message replies to; the quotes can then go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.session import materialize

MARKS = r"^(?:[ \t]*>)+"


def level_of(line: Column) -> Column:
    """How many times the line is quoted."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", ""))


def normalised(line: Column) -> Column:
    """The line's words in lower case, without its quote marks."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), r"\s+", " "))


def reply_links(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and ``parent``, the earlier turn whose lines the message quotes.

    Of several quoted messages the one quoted at the lowest level is the
    parent, then the one with the most lines, then the latest.
    """
    lines = messages.select("conv_id", "turn", F.explode(F.split("text", r"\r?\n")).alias("line"))
    lines = lines.select("conv_id", "turn", level_of(F.col("line")).alias("level"), normalised(F.col("line")).alias("said"))
    lines = lines.where("said <> ''").select("conv_id", "turn", "level", F.md5("said").alias("passage"))
    origins = lines.where("level = 0").groupBy("conv_id", "passage").agg(F.min("turn").alias("origin"))
    quoted = lines.where("level > 0").join(origins, ["conv_id", "passage"]).where("origin < turn")
    counted = quoted.groupBy("conv_id", "turn", "level", "origin").agg(F.count("*").alias("n"))
    best = F.min(F.struct("level", (-F.col("n")).alias("n"), (-F.col("origin")).alias("origin")))
    return counted.groupBy("conv_id", "turn").agg((-best["origin"]).alias("parent"))


def threads(links: DataFrame) -> DataFrame:
    """``links`` with ``thread``, the turn at the top of the chain of replies, and ``depth`` below it.

    Each round doubles the distance looked up, so chains of n replies take
    about log2(n) rounds.
    """
    found = materialize(links.withColumns({"thread": F.col("parent"), "depth": F.lit(1)}))
    while True:
        above = found.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("_top"), F.col("depth").alias("_more"))
        further = materialize(
            found.join(above, ["conv_id", "thread"], "left").select(
                "conv_id", "turn", "parent", F.coalesce("_top", "thread").alias("thread"),
                (F.col("depth") + F.coalesce("_more", F.lit(0))).alias("depth"), F.col("_top").isNotNull().alias("_moved"),
            )
        )
        found = further.drop("_moved")
        if further.where("_moved").isEmpty():
            return found


def link_quotations(messages: DataFrame) -> DataFrame:
    """Every message without its quotes, with its place in the order of replies.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  Returns these, with
    the quoted lines gone from ``text``, and ``parent`` (the turn it
    answers, null if it quotes none), ``thread`` and ``depth``: sorted by
    ``conv_id, thread, depth, turn``, every reply follows what it answers.
    Quotes of unknown origin are removed as well.  Null texts stay null and
    link to nothing, as do null turns; repeated rows are kept and linked
    alike.  Other columns are ignored.
    """
    own = F.filter(F.split("text", r"\r?\n"), lambda line: ~line.rlike(MARKS))
    linked = threads(reply_links(messages))
    return messages.select("conv_id", "turn", "role", F.btrim(F.array_join(own, "\n"), F.lit(" \t\r\n")).alias("text")).join(
        linked, ["conv_id", "turn"], "left"
    ).select(
        "conv_id", "turn", "role", "text", "parent",
        F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"),
    )
