"""Group documents whose word n-grams overlap, through banded MinHash.

Documents with the same n-grams are one text and are compared once. Each tree
files a text under one path, a hash of a fixed number of MinHash values. That
number is the largest at which a pair right at the wanted similarity meets in
some tree with the wanted probability. Texts that meet, directly or through others, are then compared
with each other exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.hash_filter import HashFilter
from vitrine.llm.words import gram_hashes, mix, slices, word_hashes

TREES, LONGEST_PATH = 24, 16
#: Texts compared in one task at a time are two blocks of this size.
BLOCK = 256


def path_length(similarity: float, recall: float) -> int:
    """The longest path that pairs at ``similarity`` share in some tree with probability ``recall``."""
    length = LONGEST_PATH
    while length > 1 and 1 - (1 - similarity**length) ** TREES < recall:
        length -= 1
    return length


def _gram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of each text; a text of fewer words has one n-gram of all of them."""
    hashes, bounds = word_hashes(texts)
    grams = gram_hashes(hashes, n)
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= n:
            yield np.unique(grams[start : end - n + 1])
        else:
            yield gram_hashes(hashes[start:end], end - start) if end > start else grams[:0]


def _filed(documents: DataFrame, n: int, length: int) -> DataFrame:
    """doc_id, text_id (two hashes of the n-gram set, null without words) and the text's path in each tree."""
    rng = np.random.default_rng(17)
    factors = rng.integers(0, 1 << 31, TREES * length, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, TREES * length, dtype=np.uint32)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                sets = list(_gram_sets(part.column(1), n))
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                first = second = np.zeros(0, np.uint64)
                paths = np.zeros((0, TREES), np.uint64)
                if len(full):
                    grams = np.concatenate(sets)
                    starts = (np.cumsum(sizes) - sizes)[full]
                    first = np.add.reduceat(mix(grams), starts)
                    second = np.bitwise_xor.reduceat(mix(grams + np.uint64(1)), starts)
                    short = (grams >> np.uint64(32)).astype(np.uint32)
                    paths = np.zeros((len(full), TREES), np.uint64)
                    for i, (factor, shift) in enumerate(zip(factors, shifts, strict=True)):
                        least = np.minimum.reduceat(short * factor + shift, starts)
                        tree = i // length
                        paths[:, tree] = mix(paths[:, tree] + least + np.uint64(tree + 1))
                row = np.full(len(sets), -1)
                row[full] = np.arange(len(full))
                pick = pa.array(row, mask=row < 0)
                offsets = pa.array(np.arange(0, paths.size + 1, TREES, dtype=np.int32))
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(first.view(np.int64)).take(pick), pa.array(second.view(np.int64)).take(pick),
                    pa.ListArray.from_arrays(offsets, pa.array(paths.ravel().view(np.int64))).take(pick),
                ], ["doc_id", "text_id", "check", "paths"])

    return documents.select("doc_id", "text").mapInArrow(file, "doc_id long, text_id long, check long, paths array<bigint>")


def _reached(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row it is connected with."""
    root = np.full(len(near), -1)
    for i in range(len(near)):
        if root[i] < 0:
            front = np.zeros(len(near), bool)
            front[i] = True
            while front.any():
                root[front] = i
                front = near[front].any(axis=0) & (root < 0)
    return root


def _compared(similarity: float):
    """A function that links the texts of one or two blocks and gives each its number of links and a text it hangs on."""

    def compare(table: pa.Table) -> pa.Table:
        ids, copies = table["doc_id"].to_numpy(), table["copies"].to_numpy()
        second = table["block"].to_numpy() == table["high_block"].to_numpy()[0]
        first = table["block"].to_numpy() == table["low_block"].to_numpy()[0]
        grams = table["grams"].combine_chunks()
        sizes = np.diff(grams.offsets.to_numpy())
        values, place = np.unique(grams.flatten().to_numpy(), return_inverse=True)
        owner = np.repeat(np.arange(len(ids)), sizes)
        shared = np.bincount(place, minlength=len(values)) > 1
        column = np.cumsum(shared) - 1
        keep = shared[place]
        owner, column = owner[keep], column[place[keep]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(ids), len(ids)), np.float32)
        for at in range(0, int(shared.sum()), 4096):
            low, high = np.searchsorted(column, [at, at + 4096])
            has = np.zeros((len(ids), min(4096, int(shared.sum()) - at)), np.float32)
            has[owner[low:high], column[low:high] - at] = 1
            common += has @ has.T
        either = sizes[:, None] + sizes[None, :] - common
        near = common >= similarity * either - 1e-6 * either
        near &= (first[:, None] & second[None, :]) | (second[:, None] & first[None, :])
        np.fill_diagonal(near, False)
        return pa.table({"doc_id": ids, "linked_to": ids[_reached(near)], "n_links": (near @ copies).astype(np.int64)})

    return compare


def similar_documents(documents: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.99) -> DataFrame:
    """doc_id, class_id and n_links of every document row.

    ``documents`` has doc_id and text; other columns are ignored. Two
    documents are linked if the Jaccard similarity of their sets of ``n``
    consecutive words is ``similarity`` or more. ``class_id`` is the smallest
    doc_id that links lead to, ``n_links`` the number of other documents
    linked directly, exact copies included. A text without words has no links.
    Rows that repeat a doc_id count as copies of one document. All pairs of
    texts that meet are compared, however many near copies there are, in
    blocks of bounded size.
    """
    filed = _filed(documents, n, path_length(similarity, recall)).checkpoint()
    texts = (
        filed.where(F.col("text_id").isNotNull() & F.col("doc_id").isNotNull()).groupBy("text_id", "check")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("paths").alias("paths")).checkpoint()
    )
    paths = texts.select("first_id", F.explode("paths").alias("path"))
    met = paths.groupBy("path").agg(F.min("first_id").alias("least"), F.count("*").alias("n")).where(F.col("n") > 1)
    groups = connected_components(paths.join(met, "path").select("first_id", "least"))

    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    members = (
        groups.join(blocks, "component")
        .join(texts.select(F.col("first_id").alias("node"), "copies"), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int")).checkpoint()
    )
    wanted = HashFilter.of(members.select("node"))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.may_hold(batch.column(0).fill_null(0).to_numpy(zero_copy_only=False))))
            for part in slices(batch, 1):
                sets = [s.view(np.int64) for s in _gram_sets(part.column(1), n)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "grams"])

    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    compared = (
        documents.select("doc_id", "text").mapInArrow(grams, "doc_id long, grams array<bigint>")
        .join(members, F.col("doc_id") == F.col("node")).dropDuplicates(["doc_id"])
        .withColumn("other", other)
        .select("component", F.least("block", "other").alias("low_block"), F.greatest("block", "other").alias("high_block"),
                "block", "doc_id", "copies", "grams")
        .groupBy("component", "low_block", "high_block")
        .applyInArrow(_compared(similarity), "doc_id long, linked_to long, n_links long").checkpoint()
    )
    links = compared.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    classes = connected_components(compared.select("doc_id", "linked_to"))
    known = (
        texts.select("text_id", "check", "first_id", "copies")
        .join(links.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
        .join(classes.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("text_id", "check", F.coalesce("component", "first_id").alias("class_id"),
                (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return filed.join(known, ["text_id", "check"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )
