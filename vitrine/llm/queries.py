"""The corpus operators applied to a folder of tables.

Each function takes ``(spark, folder)``, reads whole tables
(``documents``, ``benchmark``, ``pages`` ...) as Parquet from the folder, and
returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.chat_format import read_turns, rendered_conversations, unescaped
from vitrine.llm.decontamination import benchmark_hits
from vitrine.llm.language_id import recognised, train_language_model
from vitrine.llm.license_scan import license_places
from vitrine.llm.line_dedup import without_repeated_lines
from vitrine.llm.mixing import source_mix
from vitrine.llm.nearest_vectors import nearest_vectors
from vitrine.llm.packing import packed_documents
from vitrine.llm.secret_scan import KINDS, PATTERNS, secret_places
from vitrine.llm.similar_documents import similar_documents
from vitrine.llm.url_reputation import judged_urls


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in a benchmark item, and a digest of those items."""
    hits = benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in each document, with the places of the names."""
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    names = F.filter("places", lambda p: p["name"])
    return (
        license_places(_table(spark, folder, "documents"))
        .withColumn("names", names)
        .select(
            "doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
            F.array_min("names.start").alias("first_word"), F.array_max("names.start").alias("last_word"),
            labels(F.col("names")).alias("base_labels"), labels(F.col("places")).alias("labels"),
            F.coalesce(F.array_max("places.share"), F.lit(0.0)).alias("score"),
        )
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Render whole-message logs (conv_id, turn, role, text) and digest what is read back from the result.

    Every row is a turn of its own, by turn, then role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    events = conversations.select(
        "conv_id", F.row_number().over(order).alias("seq"), F.lit("message").alias("kind"), "role", "text"
    ).withColumn("message", F.col("seq"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return (
        rendered_conversations(events)
        .select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), loss.alias("loss"))
        .select(
            "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(said).alias("turns_sha256"),
            F.char_length("loss").cast("long").alias("loss_chars"), digest(F.col("loss")).alias("loss_sha256"),
            F.char_length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted."""
    return source_mix(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def filtered_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's host and path, and whether rules or its host's reputation allow it."""
    return judged_urls(_table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document. A quarter of the documents, by crc32 of the id, is held out of training."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_language_model(documents.where(~held_out))
    return recognised(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def similar_document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to, and how many documents it resembles."""
    return similar_documents(_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the lines that stand elsewhere already."""
    return without_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each form every document holds, and where all secrets stand."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"], s["end"]
    )), ",")
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    by_form = F.filter("secrets", lambda s: s["kind"] < len(PATTERNS))
    return secret_places(_table(spark, folder, "documents")).select(
        "doc_id", *(of_kind(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(listed(by_form).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens, with a digest of its token ids.

    ``tokenizer`` is a tokenizer file, by default the word vocabulary in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_documents(_table(spark, folder, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
