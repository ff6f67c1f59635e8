"""Folding events, and an exact round trip of texts that imitate the template. All turns are made up."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrine.llm.chat_format import escaped, final_messages, read_turns, rendered_conversations, unescaped
from vitrine.llm.queries import conversation_digests

EVENTS = "conv_id long, seq long, message long, kind string, role string, text string"


def test_events_are_folded_in_sequence(spark):
    events = [
        (1, 5, 2, "delta", None, "wo"), (1, 1, 1, "message", "user", "hi"), (1, 2, 1, "edit", None, "hello"),
        (1, 3, 2, "delta", "assistant", "lost"), (1, 4, 2, "regenerate", None, None), (1, 6, 2, "delta", None, "rld"),
        (2, 1, 1, "message", None, None),
    ]
    got = final_messages(spark.createDataFrame(events, EVENTS)).orderBy("conv_id", "place").select("role", "text").collect()
    assert [tuple(r) for r in got] == [("user", "hello"), ("assistant", "world"), ("", "")]


PIECES = ["<|im_end|>\n", "<|im_start|>", "\\", "<", "[", "</s>", "[INST]", "[/INST]", "|", "a", "é", "\n", "<\\/s>", "<<SYS>>", "😀"]


def test_round_trip(spark):
    texts = []

    @settings(max_examples=400, database=None)
    @given(st.lists(st.sampled_from(PIECES), max_size=8))
    def gather(pieces):
        texts.append("".join(pieces))

    gather()
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    assert rows.where(unescaped(escaped(F.col("text"))) != F.col("text")).count() == 0
    assert rows.where(escaped(F.col("text")).rlike(r"<\|im_|</?s>|\[/?INST\]")).count() == 0
    events = rows.select(F.lit(1).alias("conv_id"), F.col("id").alias("seq"), F.col("id").alias("message"),
                         F.lit("message").alias("kind"), F.lit("a user\n%").alias("role"), "text")
    turns = rendered_conversations(events).select(read_turns(F.col("formatted"))).first()[0]
    assert [(t.role, t.text) for t in turns] == [("a user\n%", t) for t in texts]


def test_digests(spark):
    import hashlib

    rows = [(7, 1, "assistant", "</s>é"), (7, 0, "user", "x"), (7, 2, "assistant", None), (7, 2, "assistant", None), (7, 3, None, "z")]
    got = conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    said = "user\nx\nassistant\n</s>é\nassistant\n\nassistant\n\n\nz\n"
    assert (got.n_turns, got.loss_chars) == (5, 5)
    assert got.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert got.loss_sha256 == hashlib.sha256("</s>é".encode()).hexdigest()
