"""Find benchmark passages in training texts by winnowed fingerprints.

Every window of ``span`` words is entered through one fingerprint: the
smallest hash among the word n-grams inside it. A document window can only
equal a benchmark window if their fingerprints are equal, so every shared
span of ``span`` words or more is found. Where a fingerprint is known, the
hit is extended to the whole window, neighbouring windows become one passage,
and each distinct passage is joined once with the benchmark's windows,
however many documents repeat it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.hash_filter import HashFilter
from vitrine.llm.words import gram_hashes, slices, word_hashes

GRAM = 5


def _fingerprints(hashes: np.ndarray, span: int) -> np.ndarray:
    """The smallest n-gram hash inside each window of ``span`` words."""
    grams = gram_hashes(hashes, min(GRAM, span))
    count = len(hashes) - span + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    least = grams[:count].copy()
    for j in range(1, span - min(GRAM, span) + 1):
        np.minimum(least, grams[j : j + count], out=least)
    return least


def item_windows(items: DataFrame, span: int) -> DataFrame:
    """One row per window of each item: item_id, width, window, fingerprint.

    An item of fewer than ``span`` words, but not none, is one window.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                hashes, bounds = word_hashes(part.column(1))
                for row in range(part.num_rows):
                    own = hashes[bounds[row] : bounds[row + 1]]
                    if not len(own):
                        continue
                    width = min(span, len(own))
                    found, prints = gram_hashes(own, width), _fingerprints(own, width)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([part.column(0)[row].as_py()] * len(found), pa.string()),
                            pa.array(np.full(len(found), width, np.int32)),
                            pa.array(found.view(np.int64)),
                            pa.array(prints.view(np.int64)),
                        ],
                        ["item_id", "width", "window", "fingerprint"],
                    )

    return items.mapInArrow(windows, "item_id string, width int, window long, fingerprint long")


def _scan(texts: DataFrame, known: DataFrame, widths: list[int]) -> DataFrame:
    """Per text: its id, number of words, and the passages whose windows the benchmark may hold."""
    prints = HashFilter.of(known.select("fingerprint"))
    windows = HashFilter.of(known.select("window"))

    def passages(hashes: np.ndarray, bounds: np.ndarray, found: dict[int, list[dict]]) -> None:
        ends = np.repeat(bounds[1:], np.diff(bounds))
        for width in widths:
            entered = np.flatnonzero(prints.may_hold(_fingerprints(hashes, width)))
            entered = entered[entered + width <= ends[entered]]
            if not len(entered):
                continue
            near = (entered[:, None] + np.arange(width)).ravel()
            whole = gram_hashes(hashes[near], width)[::width]
            held = windows.may_hold(whole)
            entered, whole = entered[held], whole[held]
            rows = np.searchsorted(bounds, entered, side="right") - 1
            breaks = np.flatnonzero((np.diff(entered) != 1) | (np.diff(rows) != 0)) + 1
            for at, run in zip(np.split(entered, breaks), np.split(whole, breaks), strict=True):
                if len(at):
                    row = int(np.searchsorted(bounds, at[0], side="right")) - 1
                    found.setdefault(row, []).append(
                        {"start": int(at[0] - bounds[row]), "width": width, "windows": run.view(np.int64)}
                    )

    shape = pa.list_(
        pa.struct([("start", pa.int64()), ("width", pa.int32()), ("windows", pa.list_(pa.int64()))])
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                hashes, bounds = word_hashes(part.column(1))
                found: dict[int, list[dict]] = {}
                passages(hashes, bounds, found)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(np.diff(bounds)),
                        pa.array([found.get(row, []) for row in range(part.num_rows)], shape),
                    ],
                    ["doc_id", "n_words", "passages"],
                )

    return texts.mapInArrow(
        scan,
        "doc_id long, n_words long, passages array<struct<start: bigint, width: int, windows: array<bigint>>>",
    )


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """How much of each document stands in benchmark items.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored. The result has one row per document row: doc_id,
    n_words, n_hit (words inside any shared window) and items (the distinct
    ids of items with a shared window, as sorted strings). A null or empty
    text has no words. Repeated rows of one doc_id share the union of their
    hits. An item without an id counts for n_hit but is not listed.
    """
    known = item_windows(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")),
        span,
    ).distinct().checkpoint()
    widths = sorted(r[0] for r in known.select("width").distinct().collect())
    scanned = _scan(documents.select("doc_id", "text"), known, widths).checkpoint()

    runs = (
        scanned.where(F.size("passages") > 0)
        .select("doc_id", F.explode("passages").alias("run"))
        .select("doc_id", "run.start", "run.width", "run.windows")
        .withColumn("passage", F.xxhash64("width", "windows"))
    )
    shared = (
        runs.groupBy("passage", "width").agg(F.first("windows").alias("windows"))
        .select("passage", "width", F.posexplode("windows").alias("at", "window"))
        .join(known.select("item_id", "width", "window").distinct(), ["width", "window"])
        .groupBy("passage", "width")
        .agg(F.collect_set("at").alias("at"), F.collect_set("item_id").alias("items"))
        .select(
            "passage", "items",
            F.array_distinct(F.flatten(F.transform("at", lambda a: F.sequence(a, a + F.col("width") - 1)))).alias("hit"),
        )
    )
    hits = (
        runs.select("doc_id", "start", "passage").join(shared, "passage")
        .groupBy(F.col("doc_id").alias("hit_id"))
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list(
                F.transform("hit", lambda word: word + F.col("start"))
            )))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )
    return scanned.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left").select(
        "doc_id", "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
