"""Chat formatting with Spark expressions only.

A conversation becomes one string. Adjacent turns of one role form a block::

    <|turn|>user<|text|>first text<|more|>second text<|end|>

Control strings start with ``<|`` and never go on with ``|``. Inside roles and texts every
``<|`` is written ``<||``, so no text can imitate a control string, and undoing that gives
the text back exactly. The string is built as segments, each with a flag that says whether a
model is to learn it: the texts of the assistant, and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, MORE, END = "<|turn|>", "<|text|>", "<|more|>", "<|end|>"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``segments`` (``text``, ``learn``) and ``formatted``, their sum.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are ordered by ``turn`` (NULL first), then role and text, so ties and repeated rows
    have a fixed place and all are kept. A NULL role or text counts as empty; rows without a
    ``conv_id`` form one conversation. A conversation is one output string, so its turns
    must fit in a task, as the string itself must.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"))

    def write(t: Column, i: Column) -> Column:
        same = (i > 0) & (F.get("turns", i - 1)["role"] == t["role"])
        head = F.when(same, F.lit(MORE)).otherwise(
            F.concat(F.when(i > 0, F.lit(END)).otherwise(F.lit("")), F.lit(TURN), escape(t["role"]), F.lit(TEXT)))
        return F.array(segment(head, F.lit(False)), segment(escape(t["text"]), t["role"] == LEARNT_ROLE))

    parts = F.concat(F.flatten(F.transform("turns", write)), F.array(segment(F.lit(END), F.lit(False))))
    return (sorted_turns.select("conv_id", parts.alias("segments"))
                        .withColumn("formatted", F.array_join(F.col("segments.text"), "")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string in order: an array of ``role`` and ``text``."""
    blocks = F.split(formatted, r"<\|end\|>")

    def turns_of(block: Column) -> Column:
        halves = F.split(F.substring(block, F.lit(len(TURN) + 1), F.length(block)), r"<\|text\|>")
        return F.transform(F.split(halves[1], r"<\|more\|>"),
                           lambda text: F.struct(unescape(halves[0]).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns_of))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and describe what can be read back from the output."""
    done = format_conversations(turns).withColumn("back", read_turns(F.col("formatted")))
    learnt = F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: unescape(s["text"]))
    lines = F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (done.withColumn("learnt", F.array_join(learnt, ""))
                .select("conv_id", F.size("back").cast("long").alias("n_turns"),
                        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars")))
