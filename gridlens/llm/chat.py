"""Chat formatting with a grammar that reads its own output back.

A turn is written as `### role: text`, a line feed, `</turn>` and a line feed. The reader splits at
the end marks and removes one backslash before each control string. A conversation is first written
plainly and read back; if the turns differ from the source, its texts are written with one more
backslash before every control string, which always reads back exactly. Roles are percent-encoded,
so any role is safe. Null roles and texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.text import let

END = "\n</turn>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(\\*)(###|</turn>)", r"\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\*)(###|</turn>)", "$1$2")


def head(turn: Column) -> Column:
    return F.concat(F.lit("### "), F.url_encode(turn["role"]), F.lit(": "))


def render(turns: Column, escaped: bool) -> Column:
    body = escape if escaped else (lambda text: text)
    return F.array_join(F.transform(turns, lambda t: F.concat(head(t), body(t["text"]), F.lit(END))), "")


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    parts = F.split(formatted, END, -1)

    def turn(part: Column) -> Column:
        colon = F.instr(part, ": ")
        return F.struct(F.url_decode(F.substr(part, F.lit(5), colon - 5)).alias("role"),
                        unescape(F.substr(part, colon + 2)).alias("text"))

    return F.transform(F.filter(parts, lambda p, i: i < F.size(parts) - 1), turn)


def loss_spans(turns: Column, escaped: Column) -> Column:
    """Where the trained texts lie in the formatted conversation: start (from 1) and length in characters."""
    def add(acc: Column, t: Column) -> Column:
        start = acc["next"] + F.length(head(t))
        size = F.length(F.when(escaped, escape(t["text"])).otherwise(t["text"]))
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        return F.struct((start + size + len(END)).alias("next"), F.when(
            t["role"] == TRAINED_ROLE, F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    zero = F.struct(F.lit(1).alias("next"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return F.aggregate(turns, zero, add)["spans"]


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conv_id: `formatted` text, `escaped` flag and `loss_spans`.

    `rows` has conv_id, turn, role and text; other columns are ignored. Turns are ordered by turn,
    ties by role and text. Rows without a conv_id form one conversation.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    turns = (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("source"))
             .withColumn("turns", F.transform("source", lambda t: F.struct(t["role"], t["text"]))))
    plain = let(render(F.col("turns"), escaped=False), lambda f: F.struct(
        f.alias("formatted"), (parse(f) != F.col("turns")).alias("escaped")))
    return (turns.withColumn("plain", plain)
            .withColumn("escaped", F.col("plain.escaped"))
            .withColumn("formatted", F.when(F.col("escaped"), render(F.col("turns"), escaped=True))
                        .otherwise(F.col("plain.formatted")))
            .withColumn("loss_spans", loss_spans(F.col("turns"), F.col("escaped")))
            .select("conv_id", "formatted", "escaped", "loss_spans"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what is read back from formatted conversations.

    `turns_sha256` covers role, line feed, text, line feed of every turn; `loss_*` covers the text
    under the loss spans.
    """
    spoken = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substr(F.col("formatted"), s["start"], s["length"]))), "")
    lined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (formatted.withColumn("turns", parse(F.col("formatted"))).withColumn("loss", spoken)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lined, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "escaped"))
