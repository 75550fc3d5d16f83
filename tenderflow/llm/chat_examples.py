"""Chat conversations as training examples, one for each reply.

Every reply of the assistant becomes an example of its own: all turns before it
are context, and only the text of the reply is trained on. A turn is written as

    ### role: text</turn>

Where a text holds one of these marks, a backslash is put inside the mark, and
backslashes of the text are doubled. So a text can't pass for a turn, and
``unescape`` gives it back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, END = "### ", "</turn>\n"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    """The text with no mark of the template left in it."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.regexp_replace(text, "#(?=##)", r"#\\"), F.lit("</turn>"), F.lit("<\\/turn>"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _head(role: Column) -> Column:
    return F.concat(F.lit(HEAD), F.replace(escape(role), F.lit(": "), F.lit(":\\ ")), F.lit(": "))


def chat_examples(conversations: DataFrame) -> DataFrame:
    """One example for each reply, and one for turns that no reply follows.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Null roles and texts are empty. Turns without a number come first; rows with
    the same one are all kept, in the order of role and text. Rows without a
    ``conv_id`` are one conversation; an empty table gives no examples.

    Returns ``conv_id``, ``turns`` (how many the example holds), ``text``,
    ``loss_start`` (from 0) and ``loss_chars`` of the part to train on, and
    ``whole``, which is true for the last example of a conversation: it holds all
    turns. If the last turn is no reply, that example has nothing to train on and
    ``loss_chars`` is 0 there. A conversation is put together in one row, and its examples
    grow with the square of its replies.
    """
    turn = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("_turns"))
    pieces = F.transform(
        "_turns",
        lambda t: F.struct(_head(t["role"]).alias("head"), escape(t["text"]).alias("text"), (t["role"] == ASSISTANT).alias("reply")),
    )
    rows = rows.select("conv_id", pieces.alias("_pieces"))
    written = F.transform("_pieces", lambda p: F.concat(p["head"], p["text"], F.lit(END)))
    sizes = F.transform(
        "_pieces",
        lambda p: F.struct(
            F.length(p["head"]).alias("head"), F.length(p["text"]).alias("text"), p["reply"].alias("reply")
        ),
    )
    rows = rows.select("conv_id", F.array_join(written, "").alias("_all"), sizes.alias("_sizes"))

    # Where each turn ends, from one pass over the sizes.
    def add(seen: Column, size: Column) -> Column:
        start = F.coalesce(F.try_element_at(seen, F.lit(-1))["end"], F.lit(0))
        text = start + size["head"]
        end = text + size["text"] + len(END)
        mark = F.struct(end.alias("end"), text.alias("start"), size["text"].alias("chars"), size["reply"].alias("reply"))
        return F.concat(seen, F.array(mark))

    nothing = F.array().cast("array<struct<end:int,start:int,chars:int,reply:boolean>>")
    rows = rows.select("conv_id", "_all", F.aggregate("_sizes", nothing, add).alias("_marks"))
    # Only numbers are multiplied here; each text is cut when its row is made.
    rows = rows.select("conv_id", "_all", F.size("_marks").alias("_n"), F.posexplode("_marks").alias("_place", "_m"))
    rows = rows.withColumn("whole", F.col("_place") == F.col("_n") - 1).where("_m.reply or whole")
    return rows.select(
        "conv_id",
        (F.col("_place") + 1).alias("turns"),
        F.substring("_all", F.lit(1), F.col("_m.end")).alias("text"),
        F.col("_m.start").alias("loss_start"),
        F.when(F.col("_m.reply"), F.col("_m.chars")).otherwise(0).alias("loss_chars"),
        "whole",
    )


def read_turns(text: Column) -> Column:
    """The turns of an example, as an array of ``role`` and ``text``."""

    def turn(piece: Column) -> Column:
        size = F.instr(piece, ": ")
        role = F.substring(piece, F.lit(len(HEAD) + 1), size - 1 - len(HEAD))
        rest = F.substring(piece, size + 2, F.length(piece))
        return F.struct(unescape(role).alias("role"), unescape(rest).alias("text"))

    pieces = F.split(text, END)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def trained_text(text: Column, loss_start: Column, loss_chars: Column) -> Column:
    """What an example trains on, as it was before escaping."""
    return unescape(F.substring(text, loss_start + 1, loss_chars))


def example_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of what its examples hold, to compare with the source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text and
    newline of every turn), ``loss_chars`` and ``loss_sha256`` of all text trained on,
    in order, and ``formatted_chars`` of all examples.
    """
    lines = F.transform(read_turns(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    turns = F.when(F.col("whole"), F.struct(F.size(lines).alias("n"), F.sha2(F.array_join(lines, ""), 256).alias("sha256")))
    loss = trained_text(F.col("text"), F.col("loss_start"), F.col("loss_chars"))
    rows = examples.select(
        "conv_id", F.length("text").alias("size"), turns.alias("whole"), F.struct("turns", loss.alias("loss")).alias("part")
    )
    per = rows.groupBy("conv_id").agg(
        F.max("whole").alias("whole"), F.array_sort(F.collect_list("part"))["loss"].alias("loss"), F.sum("size").alias("size")
    )
    trained = F.array_join("loss", "")
    return per.select(
        "conv_id",
        F.col("whole.n").cast("long").alias("n_turns"),
        F.col("whole.sha256").alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.col("size").alias("formatted_chars"),
    )
