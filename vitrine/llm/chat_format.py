"""Rebuild conversations from logs of events and render them for training.

A log holds, per conversation and in sequence, whole messages, streamed
pieces of text, edits and regenerations. Folding it gives each message's
final text. The template marks turns with control strings; the same strings
inside a text are escaped so that they can't be taken for marks, and can be
read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|im_start|>", "<|im_end|>\n"
#: Control strings of common chat templates; each begins with < or [.
_CONTROL = r"([<\[])(?=\|im_start\||\|im_end\||\|endoftext\||/?s>|/?INST\]|</?SYS>>)"


def escaped(text: Column) -> Column:
    """Backslashes doubled, then one backslash put after the first character of a control string."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``: a backslash after < or [ was put there unless another one follows."""
    single = F.regexp_replace(text, r"([<\[])\\(?!\\)", "$1")
    return F.replace(single, F.lit("\\\\"), F.lit("\\"))


def final_messages(events: DataFrame) -> DataFrame:
    """conv_id, place, role and text of each message once all events are applied.

    ``events`` has conv_id, seq, message (its id in the conversation), kind,
    role and text. ``message`` and ``edit`` set the text, ``regenerate``
    starts it anew, and ``delta`` adds to it. Events count in order of seq;
    events equal in seq count by kind, then text. A message's place is its
    first seq. Null texts are empty; the role is the first that is not null,
    else empty.
    """
    log = F.array_sort(F.collect_list(F.struct(
        "seq", F.coalesce("kind", F.lit("delta")).alias("kind"), F.coalesce("text", F.lit("")).alias("text"), "role"
    )))
    last_start = F.array_max(F.transform("log", lambda e, i: F.when(e["kind"] != "delta", i).otherwise(0)))
    return (
        events.groupBy("conv_id", "message").agg(log.alias("log"))
        .withColumn("last_start", last_start)
        .select(
            "conv_id", F.col("log")[0]["seq"].alias("place"), "message",
            F.coalesce(F.get(F.filter("log.role", lambda r: r.isNotNull()), F.lit(0)), F.lit("")).alias("role"),
            F.array_join(F.slice("log.text", F.col("last_start") + 1, F.size("log")), "").alias("text"),
        )
    )


def rendered_conversations(events: DataFrame) -> DataFrame:
    """conv_id, formatted and segments of each conversation in ``events`` (see ``final_messages``).

    ``segments`` are (text, loss) pieces that give ``formatted`` end to end;
    a model is trained on those with ``loss``, the assistant's texts. A
    conversation is one row, as the model reads it whole.
    """
    turn = lambda m: F.array(
        F.struct(F.concat(F.lit(TURN), F.url_encode(m["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escaped(m["text"]).alias("text"), (m["role"] == "assistant").alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
    )
    return (
        final_messages(events).groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("place", "message", "role", "text"))).alias("turns"))
        .select("conv_id", F.flatten(F.transform("turns", turn)).alias("segments"))
        .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a rendered conversation."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        F.url_decode(F.substring_index(F.substring(t, len(TURN) + 1, 1 << 30), "\n", 1)).alias("role"),
        unescaped(F.substr(t, F.instr(t, "\n") + 1)).alias("text"),
    ))
