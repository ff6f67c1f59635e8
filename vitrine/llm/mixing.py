"""Mix sources to target weights by repeating or thinning their documents.

A source's rate is its target over its size. Each document is emitted
floor(rate) times, plus one copy whose chance is the rest of the rate, decided
by a seeded hash of its id. Every run gives the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE_PATTERN = r"[^\x20\x09-\x0D]+"
#: Rates of so many sources, a few dozen bytes each, are sent to every executor; more are joined by shuffle.
MOST_BROADCAST = 100_000
SEEDS = 24


def text_size(text: Column) -> Column:
    """The number of runs of characters other than blanks; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(SIZE_PATTERN)), F.lit(0)).cast("long")


def _chance(doc_id: Column, seed: Column) -> Column:
    """A number from 0 up to 1 that depends on the id and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, seed), 11) * F.lit(2.0**-53)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """source, source_size and target for each source of ``sizes`` (source, size).

    The sources, by code point and null last, weigh ``weights``, repeating,
    and share the total size. No target exceeds ``most`` times its source;
    what is above goes to the others by weight. So the sources that stop at
    their limit are those with the least limit per weight. There is one row
    per source, so these few rows may be ordered in one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = by_limit.rowsBetween(0, Window.unboundedFollowing)
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("level", (F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                    / F.sum("weight").over(rest))
        .withColumn("free", F.col("limit") > F.col("weight") * F.col("level"))
        .withColumn("level", F.min(F.when(F.col("free"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everyone)["level"])
        .select("source", "source_size",
                F.when(F.col("free"), F.col("weight") * F.col("level")).otherwise(F.col("limit")).alias("target"))
    )


def _rates(sizes: DataFrame, weights: tuple[int, ...], most: float) -> DataFrame:
    """Targets with each source's rate and the seed whose extra copies come nearest to the target."""
    targets = _small(source_targets(sizes, weights, most).withColumn(
        "rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    ).checkpoint())
    extra = F.col("rate") - F.floor("rate")
    drawn = F.array(*(
        F.sum(F.when(_chance(F.col("doc_id"), F.lit(seed)) < extra, F.col("size")).otherwise(0)) for seed in range(SEEDS)
    ))
    totals = _with_source(sizes, targets).groupBy("source").agg(drawn.alias("drawn"))
    miss = F.transform("drawn", lambda words, seed: F.struct(
        F.abs(words + F.floor("rate") * F.col("source_size") - F.col("target")).alias("miss"), seed.alias("seed")
    ))
    return _small(
        _with_source(totals, targets)
        .withColumn("seed", F.array_min(miss)["seed"])
        .select("source", "source_size", "target", "rate", "seed").checkpoint()
    )


def _small(sources: DataFrame) -> DataFrame:
    return F.broadcast(sources) if sources.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST else sources


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    keyed = sources.withColumnRenamed("source", "source_name")
    return rows.join(keyed, rows["source"].eqNullSafe(keyed["source_name"])).drop("source_name")


def source_mix(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """How often the mix takes each document.

    ``documents`` has doc_id, text and source; other columns are ignored. One
    row per document row: doc_id, size, source_size, target and copies. An
    empty or null text has size 0; documents without a source form one source
    of their own. Rows that repeat a doc_id share its luck.
    """
    sizes = documents.select("doc_id", "source", text_size(F.col("text")).alias("size")).checkpoint()
    mixed = _with_source(sizes, _rates(sizes, weights, most))
    return mixed.select("doc_id", "size", "source_size", "target", _copies().alias("copies"))


def _copies() -> Column:
    extra = _chance(F.col("doc_id"), F.col("seed")) < F.col("rate") - F.floor("rate")
    return (F.floor("rate") + extra.cast("int")).cast("long")


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """The mix itself: every document as often as the mix takes it, with all its columns."""
    sizes = documents.select("doc_id", "source", text_size(F.col("text")).alias("size")).checkpoint()
    rates = _rates(sizes, weights, most).select(F.struct("source", "rate", "seed").alias("__mix"))
    copies = (F.floor("__mix.rate") + (
        _chance(F.col("doc_id"), F.col("__mix.seed")) < F.col("__mix.rate") - F.floor("__mix.rate")
    ).cast("int")).cast("int")
    return (
        documents.join(rates, F.col("source").eqNullSafe(F.col("__mix.source")))
        .withColumn("__mix", F.explode(F.array_repeat(F.lit(0), copies)))
        .drop("__mix")
    )
