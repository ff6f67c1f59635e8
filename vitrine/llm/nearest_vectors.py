"""Nearest vectors by inner product, through multiprobe p-stable hashing.

With one more component that makes all vectors equally long, the vectors of
largest inner product are those at the least distance. Each table hashes a
vector to a bucket by random projections cut into equal intervals. A query
visits the buckets of a table in order of the chance that a neighbour lies
there, until the chances add up to the wanted recall for neighbours of every
usual length. What it meets is ranked
by exact inner products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

#: Vectors, and queries, that meet in one task at a time; larger buckets are split into such blocks.
BLOCK = 4096
SAMPLED_QUERIES = 64
#: Values that stand for the last component of neighbours.
RESTS = 16


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding) whose vector is neither null nor zero and has only finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1 if len(column) else 0)


def best_matches(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and score of each query's k largest inner products with other ids.

    Products that a matrix multiplication finds within rounding of the k-th
    are computed again one by one, so equal vectors have equal scores and
    ties go to the smaller id.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for at in range(0, len(queries) if len(vectors) else 0, 256):
        part, own = queries[at : at + 256], query_ids[at : at + 256]
        rough = part @ vectors.T
        rough[own[:, None] == ids[None, :]] = -np.inf
        last = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(part), -np.inf)
        least = last - 1e-9 * np.where(np.isfinite(last), 1 + np.abs(last), 0)
        rows, columns = np.nonzero((rough >= least[:, None]) & (rough > -np.inf))
        scores = np.concatenate(
            [(part[rows[i : i + 65536]] * vectors[columns[i : i + 65536]]).sum(axis=1) for i in range(0, len(rows), 65536)]
            or [np.zeros(0)]
        )
        order = np.lexsort((ids[columns], -scores, rows))
        rows, columns, scores = rows[order], columns[order], scores[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        keep = rank < k
        found.append((own[rows[keep]], ids[columns[keep]], scores[keep]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


@dataclass
class HashTables:
    """Random projections shared by all tasks. ``length`` is the longest vector's."""

    projections: np.ndarray
    shifts: np.ndarray
    width: float
    length: float
    cells: int

    @classmethod
    def drawn(cls, dimensions: int, length: float, tables: int, hashes: int, cells: int = 6, seed: int = 11) -> HashTables:
        rng = np.random.default_rng(seed)
        # Projections of the lengthened vectors are normal with deviation ``length``; the outer cells are open.
        width = 4.0 * length / cells
        return cls(rng.normal(size=(tables, hashes, dimensions + 1)), rng.uniform(-0.5, 0.5, (tables, hashes)) * width, width, length, cells)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        rest = np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(axis=1), 0))
        at = np.einsum("nd,thd->nth", np.column_stack([vectors, rest]), self.projections) + self.shifts
        cell = np.clip(np.floor(at / self.width) + self.cells // 2, 0, self.cells - 1).astype(np.int64)
        return cell @ self.cells ** np.arange(cell.shape[2])

    def chances(self, queries: np.ndarray, cosine: float, rest: float) -> np.ndarray:
        """For each query, table and bucket, the chance that a neighbour at this cosine, of last component ``rest``, lies there."""
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True) * self.length
        centre = cosine * np.einsum("nd,thd->nth", unit, self.projections[:, :, :-1]) + rest * self.projections[:, :, -1] + self.shifts
        edges = (np.arange(1, self.cells) - self.cells // 2) * self.width
        spread = self.length * math.sqrt(max(1 - cosine**2 - (rest / self.length) ** 2, 1e-6)) * math.sqrt(2)
        below = 0.5 * (1 + np.vectorize(math.erf, otypes=[float])((edges - centre[..., None]) / spread))
        cell = np.diff(below, prepend=0.0, append=1.0, axis=-1)
        out = cell[:, :, 0]
        for h in range(1, cell.shape[2]):
            out = (cell[:, :, h, :, None] * out[:, :, None, :]).reshape(*out.shape[:2], -1)
        return out


def _typical_neighbours(vectors: DataFrame, queries: DataFrame, k: int, length: float) -> tuple[float, np.ndarray]:
    """A low cosine at which k-th neighbours are met, and quantiles of the neighbours' last component.

    Both come from exact search for a bounded sample of queries.
    """
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED_QUERIES).collect()
    if not sample:
        return 0.0, np.zeros(1)
    ids, rows = np.array([r[0] for r in sample]), np.array([r[1] for r in sample], float)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, matrix = batch.column(0).to_numpy(), _matrix(batch.column(1))
            found = best_matches(ids, rows, held, matrix, k)
            order = np.argsort(held)
            squares = (matrix**2).sum(axis=1)[order[np.searchsorted(held, found[1], sorter=order)]]
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[2]), pa.array(squares)], ["query_id", "score", "square"])

    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"))
    last = (
        vectors.mapInArrow(search, "query_id long, score double, square double")
        .withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)
        .groupBy("query_id").agg(F.min("score").alias("score"), F.collect_list("square").alias("squares")).collect()
    )
    norms = dict(zip(ids.tolist(), np.linalg.norm(rows, axis=1), strict=True))
    cosines = [r["score"] / norms[r["query_id"]] / length for r in last]
    if not cosines:
        return 0.0, np.zeros(1)
    rests = np.sqrt(np.maximum(length**2 - np.concatenate([r["squares"] for r in last]), 0))
    rests = np.quantile(rests, (np.arange(RESTS) + 0.5) / RESTS) if np.ptp(rests) > 1e-3 * length else rests[:1]
    return float(np.clip(np.quantile(cosines, 0.1), 0.0, 0.999)), rests


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.96, tables: int = 2, hashes: int = 2
) -> DataFrame:
    """query_id, rank, vec_id and score of the k nearest vectors found for each query.

    Both inputs have vec_id and embedding; other columns are ignored. Ids are
    unique; of repeated ids one row counts. Vectors that are null, zero, not
    finite, or of another dimension than most take no part. Buckets of any
    size are searched whole, in blocks of ``BLOCK`` vectors by ``BLOCK``
    queries. Every pair of ids is ranked by its exact inner product, ties by
    the smaller vec_id.
    """
    vectors = usable_vectors(vectors).dropDuplicates(["vec_id"])
    shapes = vectors.groupBy(F.size("embedding").alias("dimensions")).agg(
        F.count("*").alias("n"), F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))).alias("length"),
    ).orderBy(F.desc("n"), "dimensions").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if shapes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    same = F.size("embedding") == shapes["dimensions"]
    vectors = vectors.where(same)
    queries = usable_vectors(queries).dropDuplicates(["vec_id"]).where(same)
    cosine, rests = _typical_neighbours(vectors, queries, k, shapes["length"])
    hashed = HashTables.drawn(shapes["dimensions"], shapes["length"], tables, hashes)
    # A neighbour is lost only if every table misses it.
    wanted = 1 - (1 - recall) ** (1 / tables)

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = hashed.buckets(_matrix(batch.column(1)))
            for table in range(tables):
                slot = buckets[:, table] + table * hashed.cells**hashes
                yield pa.RecordBatch.from_arrays([pa.array(slot), *batch.columns], ["bucket", "vec_id", "embedding"])

    shape = "bucket long, vec_id long, embedding array<double>"
    members = vectors.mapInArrow(filed, shape)
    # There are tables x cells ** hashes buckets at most, whatever the number of vectors.
    counts = members.groupBy("bucket").agg(F.count("*").alias("n")).checkpoint()
    held = np.zeros(tables * hashed.cells**hashes, np.int64)
    for bucket, n in counts.collect():
        held[bucket] = n
    held = held.reshape(tables, -1)

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                visited = np.zeros((part.num_rows, tables, hashed.cells**hashes), bool)
                # Neighbours of every length are to be met, as those of one query may all be short.
                for rest in rests:
                    chances = hashed.chances(_matrix(part.column(1)), cosine, rest)
                    order = np.argsort(-chances, axis=2)
                    chances = np.take_along_axis(chances, order, axis=2)
                    probed = np.cumsum(chances, axis=2) - chances < wanted
                    visited |= np.take_along_axis(probed, np.argsort(order, axis=2), axis=2)
                # One of the vectors met may be the query itself.
                visited |= ((visited * held).sum(axis=2) <= k)[:, :, None]
                for table in range(tables):
                    rows, slot = np.nonzero(visited[:, table])
                    slot = slot + table * hashed.cells**hashes
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(slot), *(c.take(pa.array(rows)) for c in part.columns)], ["bucket", "vec_id", "embedding"]
                    )

    probes = queries.mapInArrow(visits, shape)
    blocks = lambda counts, name: counts.select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias(name))
    asked = probes.groupBy("bucket").agg(F.count("*").alias("n"))
    sizes = F.broadcast(blocks(counts, "of_members").join(blocks(asked, "of_probes"), "bucket").checkpoint())
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    keys = ["bucket", "member_block", "probe_block"]
    members = members.join(sizes, "bucket").select(
        "bucket", block("of_members").alias("member_block"), every("of_probes").alias("probe_block"), "vec_id", "embedding")
    probes = probes.join(sizes, "bucket").select(
        "bucket", every("of_members").alias("member_block"), block("of_probes").alias("probe_block"), "vec_id", "embedding")

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asked) or not len(held):
            asked = asked.slice(0, 0)
        found = best_matches(
            asked["vec_id"].to_numpy(), _matrix(asked["embedding"]), held["vec_id"].to_numpy(), _matrix(held["embedding"]), k)
        return pa.table({"query_id": found[0], "vec_id": found[1], "score": found[2]})

    met = probes.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        met.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
