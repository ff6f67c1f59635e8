"""Mine hard negatives: rows of other labels that score nearly as high as an anchor's positives.

Scores are inner products of integer components. To get several of them with
one multiplication, the components of several candidates are made positive and
written into separate fields of one wide number. Multiplied by an anchor's
component and summed up, every field holds the sum of its own candidate, and no
sum is large enough to run over into the next field. The numbers are doubles,
which are exact up to 53 bits, so that a matrix product does the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Doubles hold whole numbers of so many bits exactly.
WIDTH = 53
#: One task compares up to about so many anchors with so many candidates at a time.
ANCHORS, CANDIDATES = 4096, 8192
#: Scores held at a time within a task.
MOST_SCORES = 1 << 20
_NONE = np.iinfo(np.int64).min


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """The exact inner products of two matrices of whole numbers, anchors by candidates."""
    bias = int(max(np.abs(anchors).max(initial=0), np.abs(candidates).max(initial=0)))
    dimensions = anchors.shape[1]
    field = (4 * dimensions * bias**2).bit_length()
    if field > WIDTH:
        # Not even one score fits a double; Python's own numbers have any width.
        return (anchors.astype(object) @ candidates.astype(object).T).astype(np.int64)
    fields = min(WIDTH // max(field, 1), max(len(candidates), 1))
    biased = np.zeros((-(-len(candidates) // fields) * fields, dimensions))
    biased[: len(candidates)] = candidates + bias
    wide = np.einsum("f,nfd->nd", 2.0 ** (field * np.arange(fields)), biased.reshape(-1, fields, dimensions))
    sums = ((anchors + bias).astype(float) @ wide.T).astype(np.int64)
    each = (sums[:, :, None] >> (field * np.arange(fields))) & ((1 << field) - 1)
    each = each.reshape(len(anchors), -1)[:, : len(candidates)]
    return each - bias * (anchors.sum(axis=1)[:, None] + candidates.sum(axis=1)[None, :]) - dimensions * bias**2


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(rows, -1) if rows else np.zeros((0, 1), np.int64)


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest allowed scores of each row; of equal ones the first columns."""
    columns = scores.shape[1]
    if columns > k:
        masked = np.where(allowed, scores, _NONE)
        least = np.partition(masked, columns - k, axis=1)[:, columns - k]
        allowed = allowed & (scores >= least[:, None])
    rows, found = np.nonzero(allowed)
    order = np.lexsort((found, -scores[rows, found], rows))
    rows, found = rows[order], found[order]
    keep = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[keep], found[keep]


def _scored(anchors: pa.Table, candidates: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Some anchors at a time: which, their scores with all candidates, and where the labels are equal."""
    held = _matrix(candidates["vector"], len(candidates))
    own = _matrix(anchors["vector"], len(anchors))
    labels = [t["label"].to_numpy() for t in (anchors, candidates)]
    step = max(MOST_SCORES // max(len(candidates), 1), 1)
    for at in range(0, len(anchors) if len(candidates) else 0, step):
        part = slice(at, at + step)
        yield part, packed_products(own[part], held), labels[0][part, None] == labels[1][None, :]


def _in_order(candidates: pa.Table) -> pa.Table:
    return candidates.sort_by("vec_id")


def _nearest_of_label(k: int):
    def search(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = _in_order(candidates)
        ids, held = anchors["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
        found = [np.zeros((3, 0), np.int64)]
        for part, scores, same in _scored(anchors, candidates):
            rows, columns = _best(scores, same & (ids[part, None] != held[None, :]), k)
            found.append(np.stack([ids[part][rows], held[columns], scores[rows, columns]]))
        return pa.table(list(np.concatenate(found, axis=1)), ["anchor_id", "positive_id", "positive_score"])

    return search


def _nearest_of_others(k: int, least: int, most: int):
    def search(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = _in_order(candidates)
        ids, held = anchors["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
        positives = anchors["positives"].combine_chunks()
        sizes, scored = pc.list_value_length(positives).to_numpy(), positives.flatten()
        positive_ids, positive_scores = (scored.field(i).to_numpy() for i in (0, 1))
        found = [np.zeros((5, 0), np.int64)]
        for part, scores, same in _scored(anchors, candidates):
            first, n = (np.cumsum(sizes) - sizes)[part], sizes[part]
            for i in range(n.max(initial=0)):
                has = np.flatnonzero(n > i)
                positive = first[has] + i
                score = positive_scores[positive]
                at = scores[has]
                # As 100 * score may not fit 64 bits, the bounds are divided instead, towards the inside.
                low = np.array([-(-least * int(s) // 100) for s in score], np.int64)
                high = np.array([most * int(s) // 100 for s in score], np.int64)
                rows, columns = _best(at, ~same[has] & (at >= low[:, None]) & (at <= high[:, None]), k)
                found.append(np.stack([
                    ids[part][has][rows], positive_ids[positive][rows], score[rows], held[columns], at[rows, columns]
                ]))
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pa.table(list(np.concatenate(found, axis=1)), names)

    return search


def _usable(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows with a label whose vectors, in whole numbers, have 64-bit inner products."""
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")) * scale**2
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite & (squares < 2.0**61))
        .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector")).dropDuplicates(["vec_id"])
    )


def hard_negatives(
    vectors: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3,
    least: int = 50, most: int = 95, scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives, the negatives that score best within the given share of the positive.

    ``vectors`` has vec_id, embedding and label; other columns are ignored.
    Anchors are the rows whose vec_id is divisible by ``every``. Components
    become ``floor(scale * x)``. The positives are the other rows of the
    anchor's label with the highest inner product; negatives have another label
    and from ``least`` to ``most`` percent of the positive's score. Ties go to
    the smaller vec_id. All rows are compared with all anchors, in blocks.

    Rows with a null id or label, or with vectors that are null, empty, of
    another dimension than most, hold null or non-finite components, or are
    too long for 64-bit scores take no part. Of repeated ids one row counts.
    An anchor without positives, or a positive without negatives, has no rows.
    """
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    rows = _usable(vectors, scale)
    sizes = rows.groupBy(F.size("vector").alias("dimensions")).agg(
        F.count("*").alias("n"), F.count_if(F.col("vec_id") % every == 0).alias("anchors")
    ).orderBy(F.desc("n"), "dimensions").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == sizes["dimensions"]).checkpoint()
    blocks, lanes = -(-sizes["anchors"] // ANCHORS) or 1, -(-sizes["n"] // CANDIDATES)
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every_one = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.withColumn("lane", own(lanes)).withColumn("block", every_one(blocks)).groupBy("block", "lane")
    dealt = lambda anchors: anchors.withColumn("block", own(blocks)).withColumn("lane", every_one(lanes)).groupBy("block", "lane")

    def first(found: DataFrame, by: list[str], score: str, tie: str, k: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), tie))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    anchors = rows.where(F.col("vec_id") % every == 0)
    nearest = dealt(anchors).cogroup(candidates).applyInArrow(
        _nearest_of_label(positives), "anchor_id long, positive_id long, positive_score long"
    )
    chosen = first(nearest, ["anchor_id"], "positive_score", "positive_id", positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    anchors = anchors.join(chosen, F.col("vec_id") == F.col("anchor_id")).select(
        *(F.col(c).alias(c) for c in [*anchors.columns, "positives"])
    )
    found = dealt(anchors).cogroup(candidates).applyInArrow(
        _nearest_of_others(negatives, least, most),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    return first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
