"""Training examples from conversations: one for each assistant turn.

Every turn is written as ``### role: text</turn>`` and a line feed.  Inside role and
text a backslash breaks up whatever looks like a mark, so the marks of the
template are unambiguous and the original can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "### "
ROLE_END = ": "
TURN_END = "</turn>\n"


def escape(text: Column) -> Column:
    """``text`` without any turn mark; a null is an empty text."""
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(plain, F.lit("</turn>"), F.lit("<\\/turn>")), F.lit("##"), F.lit("#\\#"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turn(role: Column, text: Column) -> Column:
    """One marked turn.  In a role, a colon is broken up as well."""
    name = F.replace(escape(role), F.lit(": "), F.lit(":\\ "))
    return F.concat(F.lit(TURN_START), name, F.lit(ROLE_END), escape(text), F.lit(TURN_END))


def chat_examples(turns: DataFrame) -> DataFrame:
    """``conv_id, example, formatted, loss_start, loss_length`` from ``conv_id, turn, role, text``.

    Each assistant turn gives one example: all turns before it as context, then
    the reply.  ``loss_start`` and ``loss_length`` bound the reply's text in
    ``formatted``, in code points; only this part is to be learned.  Turns after
    the last reply, or all turns of a conversation without one, follow in a last
    row with ``loss_length`` null, so that no turn is lost; it has no context.

    Turns are in order of ``turn``; equal ones follow by role and text, nulls
    first.  Rows with a null ``conv_id`` form one conversation.  Null roles and
    texts count as empty.  Extra columns are ignored.  The examples of a
    conversation grow with the square of its length, as each repeats its context.
    """
    one = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(one)).alias("turns"))
    marked = whole.select(
        "conv_id",
        F.transform("turns", lambda t: format_turn(t["role"], t["text"])).alias("marked"),
        F.transform("turns", lambda t: F.length(escape(t["text"]))).alias("lengths"),
        F.filter(F.transform("turns", lambda t, i: F.when(t["role"] == "assistant", i + 1)), lambda i: i.isNotNull()).alias("replies"),
    )
    # The place of each reply, and of the last turn if no reply ends the conversation.
    last = F.coalesce(F.try_element_at("replies", F.lit(-1)), F.lit(0))
    places = F.when(last < F.size("marked"), F.array_append("replies", F.lit(None).cast("int"))).otherwise(F.col("replies"))
    rows = marked.select("conv_id", "marked", "lengths", last.alias("last"), F.posexplode(places).alias("example", "place"))
    context = F.array_join(F.slice("marked", F.lit(1), F.col("place")), "")
    tail = F.array_join(F.slice("marked", F.col("last") + 1, F.size("marked")), "")
    formatted = F.when(F.col("place").isNull(), tail).otherwise(context)
    length = F.element_at("lengths", F.col("place"))
    return rows.select(
        "conv_id", "example", formatted.alias("formatted"),
        F.when(F.col("place").isNotNull(), F.length(formatted) - len(TURN_END) - length).alias("loss_start"),
        F.when(F.col("place").isNotNull(), length).alias("loss_length"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role, text``."""
    marked = F.filter(F.split(formatted, TURN_END), lambda t: t != "")
    cut = F.transform(marked, lambda t: F.substring(t, F.lit(len(TURN_START) + 1), F.length(t)))
    return F.transform(
        cut,
        lambda t: F.struct(
            unescape(F.substring_index(t, ROLE_END, 1)).alias("role"),
            unescape(F.substring(t, F.instr(t, ROLE_END) + len(ROLE_END), F.length(t))).alias("text"),
        ),
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Restore every conversation from its examples and describe it.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``:
    the digests cover role and text of all turns, and all text to be learned.
    """
    trained = F.when(
        F.col("loss_length").isNotNull(), unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length")))
    )
    parts = examples.groupBy("conv_id").agg(
        F.max(F.when(F.col("loss_length").isNotNull(), F.struct("example", "formatted")))["formatted"].alias("longest"),
        F.max(F.when(F.col("loss_length").isNull(), F.col("formatted"))).alias("tail"),
        F.sort_array(F.collect_list(F.struct("example", trained.alias("text")))).alias("trained"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    turns = read_turns(F.concat(F.coalesce("longest", F.lit("")), F.coalesce("tail", F.lit(""))))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("trained", lambda t: t["text"]), "")
    return parts.withColumn("turns", turns).withColumn("learned", learned).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )
